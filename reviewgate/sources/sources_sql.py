"""DuckDB SQL stating what the source and sink queries return."""

from reviewgate.config import DOUBLE_FEATURES, FEATURES
from reviewgate.sources.ingest import PERCENT_RANGE, UNIT_RANGE, is_count, is_flag

MR_ROWS = "mr AS (SELECT DISTINCT ON (row_id) * FROM merge_requests)"

CSV_EXPORT_SQL = f"WITH {MR_ROWS} SELECT row_id, mr_id, mr_title, author, repo FROM mr"

CSV_SCAN_SQL = f"WITH {MR_ROWS} SELECT row_id, can_auto_merge, unit_test_coverage, loaded_at FROM mr"

SNAPSHOT_SINK_SQL = f"""WITH {MR_ROWS}
SELECT batch, COUNT(*) AS rows, COUNT(*) FILTER (WHERE can_auto_merge = 1) AS accepts
FROM mr WHERE can_auto_merge IN (0, 1) GROUP BY batch"""

LATEST_SNAPSHOT_SQL = f"""WITH {MR_ROWS}
SELECT row_id, batch, can_auto_merge FROM mr
WHERE batch = (SELECT MAX(batch) FROM mr) AND (can_auto_merge IS NULL OR can_auto_merge <> -1)"""

MR_CURRENT_VERSIONS_SQL = f"""WITH {MR_ROWS},
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY mr_id ORDER BY created_at DESC, loaded_at DESC,
                                        row_id DESC) AS pos,
                  COUNT(*) OVER (PARTITION BY mr_id) AS versions FROM mr)
SELECT mr_id, row_id, versions, created_at, loaded_at FROM ranked WHERE pos = 1"""


def _validation_sql() -> str:
    checks = []
    for f in FEATURES:
        if is_flag(f):
            bad = f"{f} NOT IN (0, 1)"
        elif f in UNIT_RANGE:
            bad = f"({f} < 0 OR {f} > 1)"
        elif f in PERCENT_RANGE:
            bad = f"({f} < 0 OR {f} > 100)"
        elif is_count(f):
            bad = f"{f} < 0"
        else:
            continue
        if f in DOUBLE_FEATURES:
            bad = f"({bad} OR isnan({f}))"
        checks.append(f"CASE WHEN COALESCE({bad}, false) THEN '{f}' END")
    checks.append("CASE WHEN COALESCE(can_auto_merge NOT IN (-1, 0, 1), false) THEN 'can_auto_merge' END")
    problems = "list_sort(list_filter([" + ", ".join(checks) + "]::VARCHAR[], lambda x: x IS NOT NULL))"
    return f"""WITH {MR_ROWS}, p AS (SELECT row_id, {problems} AS problems FROM mr)
SELECT row_id, len(problems) = 0 AS valid, problems FROM p"""


# Valid flag and sorted problem names of each delivered MR version.
MR_INGEST_VALIDATION_SQL = _validation_sql()
