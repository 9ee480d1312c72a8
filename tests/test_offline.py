"""Merging offline records rewrites only the months that change, all at once and only once."""

from __future__ import annotations

import glob

from lodgeframe.plans import feeds
from lodgeframe.sources import monthly
from lodgeframe.sources.tables import Catalog, table_path
from tests.helpers import bag


def test_merging_again_changes_nothing(spark, data_root, scratch_dir):
    d, table = f"{data_root}/odd", f"{scratch_dir}/table"
    monthly.create_table(spark, table, table_path(d, "bookings"))
    once = bag(feeds.merge_offline_bookings(spark, d, f"{scratch_dir}/1", table).collect())
    written = glob.glob(f"{table}/rows-*")
    assert bag(feeds.merge_offline_bookings(spark, d, f"{scratch_dir}/2", table).collect()) == once
    assert glob.glob(f"{table}/rows-*") == written
    (report,) = [spark.read.json(p).first() for p in glob.glob(f"{scratch_dir}/2/*/*/decided_report")]
    assert (report.added, report.replaced, report.removed) == (0, 0, 0) and report.ignored > 0


def test_other_months_stay_unwritten_and_readers_keep_their_version(spark, data_root, scratch_dir):
    d, table = f"{data_root}/odd", f"{scratch_dir}/table"
    bookings = Catalog(spark, d).bookings
    monthly.create_table(spark, table, table_path(d, "bookings"))
    before = monthly.read_bookings(spark, table)
    old = bag(before.collect())
    assert old == bag(bookings.collect())
    march = monthly.read_bookings(spark, table, ["2024-03"])
    assert 0 < march.count() < bookings.count()
    monthly.replace_months(spark, table, ["2024-03", "2024-04"], march.limit(2))
    assert [p.rsplit("=")[-1] for p in glob.glob(f"{table}/rows-1/month=*")] == ["2024-03"]
    now = monthly.read_bookings(spark, table)
    left = bookings.where("created_at IS NULL OR date_format(created_at, 'yyyy-MM') NOT IN ('2024-03', '2024-04')").count()
    assert now.count() == left + 2 and bag(before.collect()) == old
