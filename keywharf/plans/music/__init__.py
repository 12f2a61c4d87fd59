"""Music catalogue jobs: artist and album loads, change tracking and analytics."""
