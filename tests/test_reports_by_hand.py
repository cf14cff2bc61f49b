"""Test report boundary conditions on small synthetic inputs against hand-computed results."""

import json
from datetime import datetime

from feedwatch import columns as c
from feedwatch.codes import (
    BATCH_COMPLETED,
    BATCH_FAILED,
    BATCH_OPEN,
    TRIGGER_FAILED,
)
from feedwatch.plans import drilldown, monitor
from tests.building import (
    HOUR,
    MICROSECOND,
    make_batch,
    make_expected_file,
    make_feed,
    write_tables,
)

CUTOFF = datetime(2024, 3, 28)
EXPIRED_DEADLINE = CUTOFF - MICROSECOND


def make_batch_with_deadline(batch_key, feed_key, deadline, status=BATCH_COMPLETED):
    return make_batch(batch_key, feed_key, status, deadline - HOUR * 1.5, "1.5")


def make_tenant_feed(feed_key, tenant):
    return make_feed(feed_key) | {c.TENANT: tenant}


def test_file_status_aggregates_to_one_row_per_feed_with_all_non_key_columns(
    spark, tmp_path
):
    expected_files = [
        make_expected_file(10**9, 1, "far"),
        make_expected_file(1, 1, "near"),
    ]
    data_dir = write_tables(
        tmp_path, batch_config_dtl=expected_files, batch_txn=[make_batch(1, 1)]
    )
    [(_, entries_json)] = drilldown.aggregate_file_status_by_feed(
        spark, data_dir
    ).collect()
    first_entry, second_entry = json.loads(entries_json)
    assert (first_entry[c.FILE_NAME], second_entry[c.FILE_NAME]) == ("near", "far")
    assert (
        {c.FEED, *first_entry}
        == set(monitor.get_open_batch_files(spark, data_dir).columns)
        != set(first_entry)
    )
