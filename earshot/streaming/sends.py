"""Observed click-through rates (CTR), updated incrementally from the send and click streams.

A click may arrive before its send, and a late send may move a push to an earlier day. Each batch
therefore looks up the stored rows for its notifications and users, retracts their previous counts
from the report, and adds the updated counts. No other stored rows are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.operators.pushes import PUSH, contacts, merge_contacts, push_counts
from earshot.operators.reports import add_ctr
from earshot.plans.deliveries.tables import make_sum_merger
from earshot.sources.feeds import NOTIFICATION_CLICKS, NOTIFICATION_SENDS
from earshot.sources.inputs import Inputs
from earshot.sources.lookups import stored_rows
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table
from earshot.streaming.sinks import TriggerConfig, start_store_sink

PUSHED_CTR = Table("pushed_ctr")
_CONTACTS = Table("contacts", merge_contacts, bucket_by=tuple(PUSH))


def publish_pushed_ctr(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain `PUSHED_CTR` (notification_id, pushed_cnt, clicked_cnt, unmatched_cnt, ctr)."""
    inputs = Inputs(spark, input_folder)

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        new_contacts = materialize(contacts(batch_df, batch_df), "contacts", spark)
        counts = push_counts(new_contacts)
        if _CONTACTS in store:
            existing_contacts = materialize(
                stored_rows(store, _CONTACTS, new_contacts), "earlier-contacts"
            )
            merged_contacts = merge_contacts(
                new_contacts.unionByName(existing_contacts)
            )
            deltas = push_counts(merged_contacts).union(
                push_counts(existing_contacts, sign=-1)
            )
            counts = make_sum_merger("notification_id")(
                store.read(PUSHED_CTR).drop("ctr").union(deltas)
            )
        report = add_ctr(counts, base="pushed_cnt")
        store.commit(
            {PUSHED_CTR: report},
            add={_CONTACTS: new_contacts},
            properties=commit_properties,
        )

    sends = inputs.stream(NOTIFICATION_SENDS, pace.max_files)
    clicks = inputs.stream(NOTIFICATION_CLICKS, pace.max_files)
    return start_store_sink(
        sends.unionByName(clicks, allowMissingColumns=True),
        store_folder,
        pace,
        write_batch,
    )
