"""VAT status upkeep: save requests become commands, the latest command per
(customer, doc_no) wins, and the status table is rewritten as a new snapshot.

A save request lists the documents shown to the clerk, each with its tick. A
ticked document becomes ``đã xuất`` (issued); an unticked one, or one whose
tick is missing, becomes ``đã hủy VAT`` (cancelled). Per key the command with
the greatest (requested_at, request_id, pos) wins, so a late-arriving older
request never overrides a newer one and replaying requests changes nothing.

The upsert keeps every existing status row: a row whose key has a winner takes
the new status and ``updated_at = requested_at`` but keeps its clerk; keys no
row has are inserted with the default clerk. It is a left join plus an
anti-join, written whole as a new snapshot. Commands with a NULL customer or
document number can never apply and are returned as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.functions.codes import status_label
from shopledger.functions.display import is_issued
from shopledger.operators.latest import latest_by
from shopledger.plans.vat import STATUS_KEYS, vat_documents_all_customers
from shopledger.schemas import CODES, LedgerCodes
from shopledger.sources.status_store import status_store
from shopledger.sources.tables import read_table

STATUS_COLUMNS = ["clerk", "customer", "doc_no", "updated_at", "status"]
COMMAND_COLUMNS = ["request_id", "requested_at", "customer", "pos", "doc_no", "checked"]


def explode_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """One command per item of each request, with its 0-based position.

    ``dedupe`` drops repeated deliveries (identical rows with one request_id).
    Deciding the latest command does not need it, since copies are identical.
    """
    if dedupe:
        requests = requests.dropDuplicates(["request_id"])
    items = requests.select(
        "request_id", "requested_at", F.col("khachhang").alias("customer"), F.posexplode("data").alias("pos", "item")
    )
    return items.select(
        "request_id",
        "requested_at",
        "customer",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.chung_tu").alias("doc_no"),
        F.col("item.checked").alias("checked"),
    )


def flatten_commands(requests: DataFrame) -> DataFrame:
    """Commands with their status label; repeated deliveries listed once."""
    return explode_requests(requests).withColumn("status", status_label("checked"))


def command_rejects(commands: DataFrame) -> DataFrame:
    """Commands that can never apply: NULL customer or NULL document number."""
    bad = commands.where(F.col("customer").isNull() | F.col("doc_no").isNull())
    reason = F.when(F.col("customer").isNull(), "null_customer").otherwise("null_doc_no")
    return bad.select(*COMMAND_COLUMNS, reason.alias("reason"))


def unusable_commands(requests: DataFrame) -> DataFrame:
    """The rejects of all requests, those of a request that was delivered repeatedly only once."""
    return command_rejects(explode_requests(requests, dedupe=False)).dropDuplicates(["request_id", "pos"])


def latest_commands(commands: DataFrame) -> DataFrame:
    """Per (customer, doc_no) the command with the greatest (requested_at, request_id, pos)."""
    valid = commands.where(F.col("customer").isNotNull() & F.col("doc_no").isNotNull())
    winners = latest_by(valid, STATUS_KEYS, ["requested_at", "request_id", "pos"], ["checked"])
    return winners.select(
        "customer", "doc_no", "request_id", "requested_at", "pos", "checked", status_label("checked").alias("status")
    )


def status_updates(status: DataFrame, winners: DataFrame) -> DataFrame:
    """Existing status rows whose key has a winning command, with their new values."""
    w = winners.select("customer", "doc_no", F.col("status").alias("_new"), F.col("requested_at").alias("_at"))
    return status.join(w, STATUS_KEYS, "inner").select(
        "clerk", "customer", "doc_no", F.col("_at").alias("updated_at"), F.col("_new").alias("status")
    )


def status_inserts(status: DataFrame, winners: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Winning commands whose key no status row has, as new status rows."""
    keys = status.select(*STATUS_KEYS).distinct()
    return winners.join(keys, STATUS_KEYS, "left_anti").select(
        F.lit(codes.default_clerk).alias("clerk"),
        "customer",
        "doc_no",
        F.col("requested_at").alias("updated_at"),
        "status",
    )


def apply_vat_status(status: DataFrame, winners: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """The next status snapshot: every status row (updated where its key has a
    winner) plus one inserted row per winning key no status row has.

    The update is a left join, which adaptive execution can split when one key
    repeats across many status rows; the inserts anti-join the distinct status
    keys, so repeats are collapsed before the shuffle. A NULL key never matches
    and its rows pass through unchanged.
    """
    w = winners.select(
        F.col("customer").alias("_wc"),
        F.col("doc_no").alias("_wd"),
        F.col("requested_at").alias("_at"),
        F.col("status").alias("_new"),
    )
    cond = (status["customer"] == w["_wc"]) & (status["doc_no"] == w["_wd"])
    matched = F.col("_wc").isNotNull()
    updated = status.join(w, cond, "left").select(
        "clerk",
        "customer",
        "doc_no",
        F.when(matched, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(matched, F.col("_new")).otherwise(F.col("status")).alias("status"),
    )
    return updated.unionByName(status_inserts(status, winners, codes))


def apply_saves(status: DataFrame, saves: DataFrame) -> DataFrame:
    """The status table after all ``saves``, which may hold several for a document, and one more than once."""
    return apply_vat_status(status, latest_commands(saves))


def newest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``vat_status`` table with all saves that jobs have added to the session's status store."""
    status, store = read_table(spark, tables_dir, "vat_status"), status_store(spark)
    return apply_saves(status, store.saves()) if store else status


def build_requests(tax: DataFrame, status: DataFrame, date_from, date_to, codes: LedgerCodes = CODES) -> DataFrame:
    """One save request per customer listing every shown document with its tick.

    The tick stands in for the clerk's choice: a document is checked when its
    current status is exactly 'issued'. Items are in report order (newest
    first, then document number), as the document screen lists them.
    """
    docs = vat_documents_all_customers(tax, status, date_from, date_to).where(F.col("customer").isNotNull())
    # Microseconds since 1970-01-01 of the zone-less time, negated so that an
    # ascending sort lists the newest document first; no session time zone
    # takes part.
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', doc_ts)")
    item = F.struct(
        (-micros).alias("_k"),
        F.col("doc_no").alias("chung_tu"),
        is_issued("status").alias("checked"),
    )
    grouped = docs.groupBy("customer").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(
        F.col("customer").alias("khachhang"),
        F.transform("_items", lambda x: F.struct(x["chung_tu"].alias("chung_tu"), x["checked"].alias("checked"))).alias(
            "data"
        ),
    )


def requests_audit(requests: DataFrame) -> DataFrame:
    """Per request: deliveries, items ticked, cancelled or unusable, and repeated documents.

    Item counts are array expressions on one delivery (no explode or shuffle);
    the deliveries of a request are then combined in one aggregate.
    """
    data = F.col("data")
    n_items = F.when(data.isNull(), F.lit(0)).otherwise(F.size(data))
    def is_ticked(x):
        return F.coalesce(x["checked"], F.lit(False))

    ticked = F.when(data.isNull(), F.lit(0)).otherwise(F.size(F.filter(data, is_ticked)))
    null_docs = F.when(data.isNull(), F.lit(0)).otherwise(F.size(F.filter(data, lambda x: x["chung_tu"].isNull())))
    docs = F.array_sort(F.filter(F.transform(data, lambda x: x["chung_tu"]), lambda d: d.isNotNull()))
    # In a sorted list a value is repeated when it equals its predecessor.
    repeats = F.filter(docs, lambda d, i: F.when(i > 0, d == F.element_at(docs, i)).otherwise(F.lit(False)))
    n_repeated = F.when(data.isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(repeats)))
    per_row = requests.select(
        "request_id",
        "requested_at",
        F.col("khachhang").alias("customer"),
        n_items.alias("items"),
        ticked.alias("issued_items"),
        F.when(F.col("khachhang").isNull(), n_items).otherwise(null_docs).alias("rejected_items"),
        n_repeated.alias("repeated_docs"),
    )
    out = per_row.groupBy("request_id").agg(
        F.max("requested_at").alias("requested_at"),
        F.max("customer").alias("customer"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("items").alias("items"),
        F.max("issued_items").alias("issued_items"),
        F.max("rejected_items").alias("rejected_items"),
        F.max("repeated_docs").alias("repeated_docs"),
    )
    return out.select(
        "request_id",
        "requested_at",
        "customer",
        "deliveries",
        F.col("items").cast("bigint"),
        F.col("issued_items").cast("bigint"),
        (F.col("items") - F.col("issued_items")).cast("bigint").alias("cancelled_items"),
        F.col("rejected_items").cast("bigint"),
        F.col("repeated_docs").cast("bigint"),
    )


def clerk_activity(status: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """Per clerk: rows, distinct documents, issued / cancelled / other rows, last update."""
    st = F.col("status")
    return status.groupBy("clerk").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("customer", "doc_no")).alias("documents"),
        F.count(F.when(st == F.lit(codes.issued), 1)).alias("issued"),
        F.count(F.when(st == F.lit(codes.cancelled), 1)).alias("cancelled"),
        F.count(F.when(~F.coalesce(st.isin(codes.issued, codes.cancelled), F.lit(False)), 1)).alias("other"),
        F.max("updated_at").alias("last_update"),
    )


def nameless_saves(changes: DataFrame) -> DataFrame:
    """Saves that name no document, because their customer or document number is NULL."""
    return changes.where("customer IS NULL OR doc_no IS NULL").dropDuplicates(["save_id"])


def status_history(changes: DataFrame, codes: LedgerCodes = CODES) -> DataFrame:
    """One row per change of a document's VAT status, with the status before it.

    Saves of one document are ordered by time, then ``save_id``; repeated
    deliveries count once, and saving the same status again is no change.
    ``issued_at`` tells, for a cancelled invoice, when it was last issued.
    """
    saves = changes.where("customer IS NOT NULL AND doc_no IS NOT NULL").dropDuplicates(["save_id"])
    document = Window.partitionBy("customer", "doc_no").orderBy("saved_at", "save_id")
    earlier = document.rowsBetween(Window.unboundedPreceding, -1)
    changed = saves.select(
        "*", F.lag("status").over(document).alias("previous_status"), F.row_number().over(document).alias("_n")
    ).withColumn("_changed", (F.col("_n") == 1) | ~F.col("status").eqNullSafe(F.col("previous_status")))
    issued = F.when(F.col("_changed") & (F.col("status") == codes.issued), F.col("saved_at"))
    dated = changed.withColumn("_issued", F.last(issued, ignorenulls=True).over(earlier)).where("_changed")
    return dated.select(
        "save_id",
        "customer",
        "doc_no",
        F.col("saved_at").alias("changed_at"),
        "clerk",
        "previous_status",
        "status",
        F.when(F.col("status") == codes.cancelled, F.col("_issued")).alias("issued_at"),
    )
