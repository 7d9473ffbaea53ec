"""Lines that don't fit, repeated deliveries and restarts of the intake; repeated database deliveries."""

from __future__ import annotations

from collections import Counter
from followtrack.streaming.intake import start_intake, taken_in

GOOD = '{"request_id": %d, "sweep_id": 1, "username": "é", "http_status": null, "body": "a\\nb", "fetched_at": "2024-01-02T03:04:05.000006"}'


def test_every_line_is_taken_in_once(spark, scratch):
    # Made-up lines: wrong types, no JSON, and required values missing.
    bad = ['{"request_id":7,"http_status":"timeout"}', "<html> not json", GOOD.replace("2024-01-02", "soon") % 9, '{"request_id": 8}', "[]"]
    landings = [[GOOD % 1, GOOD % 1, bad[0], bad[1]], [GOOD % 1, GOOD % 2, *bad, bad[2]]]
    (scratch / "files").mkdir()
    for i, lines in enumerate(landings):
        (scratch / "files" / f"{i}.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
        start_intake(spark, f"{scratch}/files", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    landed = taken_in(spark, f"{scratch}/out", "landing").collect()
    assert sorted((r.request_id, r.username, r.body, str(r.fetched_at), r.rejected_line) for r in landed) == [
        (i, "é", "a\nb", "2024-01-02 03:04:05.000006", None) for i in (1, 2)]
    rejected = taken_in(spark, f"{scratch}/out", "quarantine").collect()
    assert Counter(r.rejected_line for r in rejected) == Counter(bad)
    assert all(r.request_id is None and r.username is None for r in rejected)
