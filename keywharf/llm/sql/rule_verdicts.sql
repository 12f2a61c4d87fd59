WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS phrase
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        [
            n_words < 50,
            100 * n_repeat_words > 50 * n_words,
            word_chars NOT BETWEEN 2 * n_words AND 12 * n_words,
            100 * n_symbols > 20 * n_words,
            100 * n_dup_lines > 50 * len(lines),
            100 * len(regexp_extract_all(body, '\p{Lu}')) > 40 * word_chars,
            100 * len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) > 20 * n_words
        ] AS fails
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed,
    NOT list_contains(fails, true) AS kept,
    coalesce(list_sum(list_where([1, 2, 4, 8, 16, 32, 64], fails)), 0)::BIGINT AS failure_bits,
    coalesce(array_to_string(list_where([
        'too_few_words', 'repeated_phrases', 'odd_word_length', 'many_symbols', 'repeated_lines', 'many_capitals',
        'few_letters'
    ], fails), ','), '') AS failed_rules,
    2 AS policy_version
FROM measured
