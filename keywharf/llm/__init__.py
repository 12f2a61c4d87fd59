"""Operators that turn raw documents into training data for language models.

Operators select only the columns they need, so extra input columns never collide with internal ones. Null text is
treated as empty unless documented otherwise. Most operators scan their input more than once, so pass a materialized
table rather than an expensive or nondeterministic query. Nothing else in the library imports this package.
"""

from keywharf.shipping import register_module_by_value

register_module_by_value(__name__)
