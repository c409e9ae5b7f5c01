"""Archive replicas made up for the test, with deliberate damage."""

from __future__ import annotations

from annexa.llm.archive_fixity import fixity_audit


def test_only_damaged_records_are_reported(spark):
    fields = "file string, offset long, record binary, hash string"
    good = [(f"f{i % 2}", i * 50_000, b"WARC-Target-URI: http://x/%d\r\n" % i, "h") for i in range(400)] + [
        (None, 1, b"x", "h"), ("f2", None, b"x", "h"), ("f3", 0, None, "h")]
    bad = [r for i, r in enumerate(good) if i != 7]
    bad[100] = (*bad[100][:2], b"damaged", "h")
    bad.append(("f4", 10**12, b"new", "h"))
    left, right = spark.createDataFrame(good, fields), spark.createDataFrame([*bad, bad[0]], fields)
    got = {(r.file, r.offset, r.status) for r in fixity_audit(left, right).collect()}
    assert got == {("f1", 7 * 50_000, "only_left"), (bad[100][0], bad[100][1], "changed"), ("f4", 10**12, "only_right")}
    assert fixity_audit(left, left).count() == 0
    assert fixity_audit(left.limit(0), left.limit(0)).count() == 0


def test_two_records_at_one_offset_do_not_hide_damage(spark):
    fields = "file string, offset long, record binary"
    left = spark.createDataFrame([("f", 0, b"a"), ("f", 9, b"b")], fields)
    right = spark.createDataFrame([("f", 0, b"a"), ("f", 9, b"b"), ("f", 9, b"other")], fields)
    found = fixity_audit(left, right).collect()
    assert [(r.offset, r.status) for r in found] == [(9, "changed")] and found[0].left_hash in found[0].right_hash.split("+")
    assert fixity_audit(right, right).count() == 0
