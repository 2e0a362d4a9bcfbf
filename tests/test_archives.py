"""Validity verdicts of incoming archives."""

import pyarrow as pa

from headway.sources import archives


def test_archives_are_checked_one_at_a_time():
    batch = pa.RecordBatch.from_pydict({"archive_id": [1, 2], "content": [b"not an archive", None]})
    verdict = {"valid": False, "reason": "not_zip", "missing": None, "unreadable": None}
    assert [b.to_pylist() for b in archives._verdicts(iter([batch]))] == [[{"archive_id": i, **verdict}] for i in (1, 2)]
