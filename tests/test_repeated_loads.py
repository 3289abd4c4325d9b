"""Loads that go on where the last one ended: audited batches and billing files."""

from __future__ import annotations

from starkit.plans import audited_publish as ap
from starkit.plans import billing_ledger as bl
from starkit.plans.billing import parsed_billing
from tests.conftest import rows_equal


def test_batches_are_published_after_their_audit(spark, duck, root, tmp_path):
    expected = duck.execute(ap.AUDITED_BATCH_PUBLISH_SQL).fetchall()
    assert {r[3] for r in expected} == {True, False}
    raw, out = f"{tmp_path}/raw", f"{tmp_path}/out"
    for name in ("customer_master", "products"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{raw}/{name}.parquet")
    sales = spark.read.parquet(f"{root}/sales_batches.parquet")
    middle = expected[len(expected) // 2][0]
    for part in (sales.where(sales.batch_id <= middle), sales.where(sales.batch_id > middle), sales.limit(0)):
        part.write.mode("append").parquet(f"{raw}/sales_batches.parquet")
        outcomes = ap.publish_batches(spark, raw, out).read()
    rows_equal(outcomes.collect(), expected)
    table = ap.published_sales(spark, out)
    assert tuple(table.selectExpr("count(*)", "sum(total_amount)").first()) == expected[-1][4:]
    held = {r[0] for r in expected if not r[3]}
    assert not {r.batch_id for r in table.select("batch_id").distinct().collect()} & held


def test_each_billing_file_is_loaded_once(spark, root, tmp_path):
    files = spark.read.parquet(f"{root}/billing_files.parquet")
    order = [(r.landed_at, r.file_name) for r in files.orderBy("landed_at", "file_name").collect()]
    parsed, seen, expected, so_far = {}, set(), [], 0
    for r in parsed_billing(spark, root).collect():
        parsed.setdefault(r.file_name, []).append(r)
    for landed_at, name in order:
        records = sorted(parsed.get(name, []), key=lambda r: r.line_no)
        good = [tuple(r[c] for c in bl.FIELDS) for r in records if r.reject_reason is None]
        new = [r for r in dict.fromkeys(good) if r not in seen]
        seen |= set(new)
        so_far += len(new)
        worth = sum(r[bl.FIELDS.index("treatment_amount")] or 0 for r in new)
        expected.append((name, landed_at, len(records), len(records) - len(good), len(good) - len(new), len(new), worth, so_far))
    rows_equal(bl.billing_load_ledger(spark, root).collect(), expected, ordered=True)

    out, half = str(tmp_path), order[len(order) // 2][0]
    for part in (files.where(files.landed_at <= half), files, files):  # the last call finds nothing new
        log = bl.load_new_files(spark, part, out)
    assert log.mark() == 2
    rows_equal(bl.ledger(log).collect(), expected)
