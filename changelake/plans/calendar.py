"""Fixed timestamps at which the exports were taken. Queries use these instead of the wall clock."""

from changelake.functions.times import utc

CAPTURE_START = utc(2025, 9, 1)
# Cutoff for the table exports and the ingested change log; the topic dumps continue from here.
EXPORTED_AT = utc(2025, 11, 1)
DUMPED_AT = utc(2025, 11, 11)
