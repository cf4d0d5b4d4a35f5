"""DataFrame operators the jobs are built from."""

from wavelake.operators.pairs import pair_sample, pair_totals, with_group_size
from wavelake.operators.quality import key_report, orphan_counts, unmatched_values
from wavelake.operators.rows import latest_per_key, one_per_key, unpivot_codes

__all__ = [
    "pair_sample", "pair_totals", "with_group_size",
    "key_report", "orphan_counts", "unmatched_values",
    "latest_per_key", "one_per_key", "unpivot_codes",
]
