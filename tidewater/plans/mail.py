"""Mail documents: intake dedup, text extraction routing, PII redaction, model-reply parsing,
statement itemisation, marts, full-text postings and keyword search.

Inputs are ``mail_documents`` (one row per scanned file), ``mail_pages``
(page text layers and OCR output of pending files) and ``mail_responses``
(language-model replies).  The model calls themselves are outside Spark;
the corpus-wide work on both sides of them is here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.jsontext import one_array, one_object
from tidewater.functions.pii import redact, strip_ws
from tidewater.operators.merge import latest_per_key, replace_groups, replace_keys, unseen, upsert
from tidewater.operators import quality as Q
from tidewater.operators.ordering import number_in_order
from tidewater.operators.similarity import similar_sets
from tidewater.session import run_folder, state_folder
from tidewater.sources.buckets import BucketedTables
from tidewater.sources.standing import StandingTables
from tidewater.sources.tables import processing_log, read_table

MAX_FILE_BYTES = 50 * 1024 * 1024
MIN_CHARS_PER_PAGE = 50
LOW_CONFIDENCE = 60.0
CHUNK_SIZE = 4000
CHUNK_OVERLAP = 150
MAX_CHARS = 6000
BILLED_TYPES = ["statement", "utility", "insurance"]
DEFAULT_AS_OF = "2025-04-01"

# Common English words left out of the full-text postings.
STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself", "yourselves",
    "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for", "with", "about",
    "against", "between", "into", "through", "during", "before", "after", "above", "below", "to", "from", "up",
    "down", "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here", "there", "when",
    "where", "why", "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don", "should",
    "now",
]
TERM = r"[\p{L}\p{N}]+"


# --------------------------------------------------------------------------------------------
# Intake and extraction
# --------------------------------------------------------------------------------------------

def read_document_inbox(spark: SparkSession, folder: str, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Files of an upload folder with key, size, SHA-256 and validity (``%PDF`` magic, at most ``max_bytes``).

    Only files within the size limit are read and hashed; larger files are
    listed from their metadata alone (the length filter reaches the file
    source, and their content is never loaded) and come back invalid.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    small = files.filter(F.col("length") <= max_bytes).select(
        F.col("path").alias("minio_key"), F.col("length").alias("file_size_bytes"),
        F.sha2(F.col("content"), 256).alias("file_hash"),
        (F.substring(F.col("content"), 1, 4) == F.lit(b"%PDF")).alias("valid"),
        F.col("modificationTime").alias("ingest_ts"),
    )
    large = files.filter(F.col("length") > max_bytes).select(
        F.col("path").alias("minio_key"), F.col("length").alias("file_size_bytes"),
        F.lit(None).cast("string").alias("file_hash"), F.lit(False).alias("valid"),
        F.col("modificationTime").alias("ingest_ts"),
    )
    return small.unionByName(large)


def dedup_documents(new: DataFrame, known: DataFrame) -> DataFrame:
    """Admit new documents unless their content hash is already stored as a completed document.

    A hash known as complete points every new copy at the lowest such id;
    otherwise the first copy of a hash in the batch (by ingest time, then
    id) is admitted and later copies point at it.  Failed or pending
    documents never block a retry.
    """
    done = known.filter(F.col("extraction_status") == "complete").groupBy("file_hash").agg(
        F.min("id").alias("_known_id"))
    # the first copy per hash as a minimum (combined map-side), so one very common hash never lands in one task
    first = new.groupBy("file_hash").agg(
        F.min(F.struct(F.col("ingest_ts").isNull().alias("n"), F.col("ingest_ts").alias("t"), F.col("id").alias("i")))
        ["i"].alias("_first_id"))
    j = new.join(first, "file_hash", "left").join(done, "file_hash", "left")
    dup = F.coalesce(F.col("_known_id"), F.when(F.col("id") != F.col("_first_id"), F.col("_first_id")))
    return j.select("id", "file_hash", dup.isNull().alias("admitted"), dup.cast("bigint").alias("duplicate_of"))


def may_be_admitted(docs: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> Column:
    """Whether a listed document is named as a PDF and at most ``max_bytes`` long; an unknown size is no obstacle."""
    return F.coalesce(F.lower(docs["minio_key"]).endswith(".pdf"), F.lit(False)) & F.coalesce(docs["file_size_bytes"] <= max_bytes, F.lit(True))


def judge_documents(new: DataFrame, known: DataFrame) -> DataFrame:
    """The outcome of every new document, as ``status`` (admitted, duplicate or rejected) and ``message``.

    ``new`` tells by ``valid`` which files are readable PDFs of an accepted size.  The others are rejected and never
    stand in the way of a valid copy; the rest goes through ``dedup_documents``.
    """
    judged = dedup_documents(new.filter("valid"), known).withColumns({
        "status": F.when(F.col("admitted"), "admitted").otherwise("duplicate"),
        "message": F.when(F.col("admitted"), "new file").otherwise(F.concat(F.lit("duplicate of "), F.col("duplicate_of").cast("string")))})
    rejected = new.filter(~F.coalesce("valid", F.lit(False))).select(
        "id", "file_hash", F.lit(False).alias("admitted"), F.lit(None).cast("bigint").alias("duplicate_of"),
        F.lit("rejected").alias("status"), F.lit("no PDF, or too large").alias("message"))
    return judged.unionByName(rejected)


def take_in_uploads(spark: SparkSession, inbox: str, folder: str, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Bring the files uploaded since the last run into the document table kept below ``folder``, and return the table.

    New files get the next ids in order of their upload.  Admitted ones wait for extraction as ``pending``, others stay
    listed as ``duplicate`` or ``rejected`` and are not looked at again.  Each outcome is logged in ``folder/log``.
    """
    tables = BucketedTables(spark, folder, "minio_key")
    known, files = tables.read("documents"), read_document_inbox(spark, inbox, max_bytes)
    last = 0
    if known is not None:
        last = known.agg(F.max("id")).first()[0] or 0
        files = unseen(files, known, ["minio_key"])
        if files.isEmpty():
            return known
    new = number_in_order(files, ["ingest_ts", "minio_key"], "id").withColumn("id", F.col("id") + last)
    stored = known if known is not None else new.limit(0).withColumn("extraction_status", F.lit(None).cast("string"))
    outcomes = judge_documents(new, stored)
    state = F.when(F.col("status") == "admitted", "pending").otherwise(F.col("status")).alias("extraction_status")
    rows = new.drop("valid").join(outcomes.select("id", "duplicate_of", "message", state), "id")
    table = tables.change("documents", rows, lambda present, batch: present.unionByName(batch), keys=new.select("minio_key"))
    log = table.filter(F.col("id") > last).select(
        F.col("id").alias("document_id"), F.lit("intake").alias("stage"),
        F.when(F.col("extraction_status") == "pending", "admitted").otherwise(F.col("extraction_status")).alias("status"), "message")
    processing_log(log, uuid.uuid4().hex).write.mode("append").parquet(f"{folder}/log")
    return table


def _distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.select("document_id", "page_no", "text_layer", "ocr_text", "ocr_confidences").distinct()


def _join_pages(text: Column) -> Column:
    """Texts of a document's pages in page order joined by a blank line (NULLs skipped)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("page_no"), text.alias("t"))))
    return F.array_join(F.transform(ordered, lambda s: s["t"]), "\n\n")


def assemble_text(pages: DataFrame) -> DataFrame:
    """Non-empty text layers joined in page order; ``page_count`` counts every distinct page.

    Pages are distinct rows: two texts under one page number are two pages.
    """
    p = _distinct_pages(pages)
    non_empty = F.when(F.length(F.col("text_layer")) > 0, F.col("text_layer"))
    return p.groupBy("document_id").agg(
        _join_pages(non_empty).alias("text"), F.count(F.lit(1)).cast("int").alias("page_count"))


def route_extraction(pages: DataFrame) -> DataFrame:
    """Text layer or OCR per document, with OCR confidence and status.

    Under 50 stripped characters per page selects OCR.  Confidence is the
    mean over pages of each page's mean word confidence above 0 (a page
    without any counts 0).  OCR with a missing page text fails.
    """
    p = _distinct_pages(pages)
    page_conf = F.coalesce(F.aggregate(
        F.filter("ocr_confidences", lambda c: c > 0), F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda acc, c: F.struct((acc["s"] + c).alias("s"), (acc["n"] + 1).alias("n")),
        lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]).otherwise(F.lit(0.0)),
    ), F.lit(0.0))
    non_empty = F.when(F.length(F.col("text_layer")) > 0, F.col("text_layer"))
    per_doc = p.groupBy("document_id").agg(
        _join_pages(non_empty).alias("layer_text"),
        _join_pages(F.coalesce(F.col("ocr_text"), F.lit(""))).alias("ocr_joined"),
        F.count(F.lit(1)).alias("page_count"),
        F.avg(page_conf).alias("ocr_conf"),
        F.count_if(F.col("ocr_text").isNull()).alias("missing_ocr"),
    )
    use_ocr = F.length(strip_ws(F.col("layer_text"))) < F.col("page_count") * MIN_CHARS_PER_PAGE
    conf = F.coalesce(F.col("ocr_conf"), F.lit(0.0))
    method = (F.when(~use_ocr, "text_layer").when(conf < LOW_CONFIDENCE, "tesseract_low_confidence")
              .otherwise("tesseract"))
    failed = use_ocr & (F.col("missing_ocr") > 0)
    return per_doc.select(
        "document_id", method.alias("extraction_method"),
        F.when(failed, "failed").otherwise("complete").alias("extraction_status"),
        F.when(failed, F.lit("")).when(use_ocr, F.col("ocr_joined")).otherwise(F.col("layer_text")).alias("text"),
        F.when(use_ocr, conf).alias("confidence"),
    )


# --------------------------------------------------------------------------------------------
# Redaction and model requests
# --------------------------------------------------------------------------------------------

def redact_documents(docs: DataFrame) -> DataFrame:
    return redact(docs.filter(F.col("raw_text").isNotNull()).select("id", "raw_text"), "raw_text").select(
        "id", "redacted_text", "redaction_count", "labels")


def enrichment_requests(docs: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """Redact first, then cut to ``max_chars`` characters for the model."""
    ok = docs.filter((F.col("extraction_status") == "complete") & (F.length(strip_ws(F.col("raw_text"))) > 0))
    r = redact(ok.select("id", "raw_text"), "raw_text")
    return r.select(
        "id", F.substring("redacted_text", 1, max_chars).alias("text"),
        F.least(F.length("redacted_text"), F.lit(max_chars)).cast("int").alias("chars_sent"),
        (F.length("redacted_text") > max_chars).alias("was_truncated"),
    )


def chunk_text(df: DataFrame, text_col: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping chunks starting at 0, size - overlap, ... while the start is below the length."""
    step = size - overlap
    n = F.length(F.col(text_col))
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return df.select("*", F.posexplode(starts).alias("chunk_no", "chunk_start")).select(
        *[c for c in df.columns if c != text_col], F.col("chunk_no").cast("int"), F.col("chunk_start").cast("int"),
        F.substring(F.col(text_col), F.col("chunk_start") + 1, F.lit(size)).alias("chunk_text"))


def statement_chunks(docs: DataFrame, enrichments: DataFrame) -> DataFrame:
    statements = enrichments.filter(F.col("parse_ok") & (F.col("document_type") == "statement"))
    d = docs.filter(F.length(F.col("raw_text")) > 0).join(
        statements.select(F.col("document_id").alias("id")), "id", "left_semi")
    r = redact(d.select("id", "raw_text"), "raw_text").select("id", "redacted_text")
    return chunk_text(r, "redacted_text").select("id", "chunk_no", "chunk_start", "chunk_text")


# --------------------------------------------------------------------------------------------
# Model replies and user updates
# --------------------------------------------------------------------------------------------

_AMOUNT_TEXT = "array<struct<label:string, value:string>>"
_AMOUNT = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.DecimalType(12, 2))])
ENRICHMENT_SCHEMA = T.StructType([
    T.StructField("document_type", T.StringType()), T.StructField("sender", T.StringType()),
    T.StructField("sender_raw", T.StringType()), T.StructField("document_date", T.StringType()),
    T.StructField("dollar_amounts", T.StringType()), T.StructField("action_required", T.StringType()),
    T.StructField("action_description", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("addressee_name", T.StringType()), T.StructField("mail_owner", T.StringType()),
])
TRANSACTION_ITEM = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("payee", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)), T.StructField("type", T.StringType()),
])


def strip_fences(text: Column) -> Column:
    """Remove a leading ```` ``` ```` fence (with an optional language word) and a trailing one."""
    t = strip_ws(text)
    t = F.regexp_replace(t, r"^```[A-Za-z0-9_-]*", "")
    return strip_ws(F.regexp_replace(t, r"```$", ""))


def _iso_date(col: Column) -> Column:
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), col.try_cast("date"))


def parse_enrichments(responses: DataFrame) -> DataFrame:
    """The latest enrichment reply per document, parsed.

    Invalid JSON gives ``parse_ok`` false and NULL fields.  In valid JSON a field of the wrong type is NULL (or its
    default) and the others are kept.
    """
    r = latest_per_key(responses.filter(F.col("kind") == "enrichment"), ["document_id"],
                       [F.col("responded_ts").desc_nulls_last(), F.col("response_text").desc()])
    body = strip_fences(F.col("response_text"))
    j = r.select("*", one_object(body, ENRICHMENT_SCHEMA).alias("j"))
    ok = F.col("j").isNotNull()

    amounts = F.transform(F.from_json("j.dollar_amounts", _AMOUNT_TEXT), lambda a: F.struct(
        a["label"].alias("label"), a["value"].try_cast("decimal(12,2)").alias("value")))

    def f(c: Column) -> Column:
        return F.when(ok, c)

    return j.select(
        F.col("document_id").cast("bigint"), ok.alias("parse_ok"),
        f(F.col("j.document_type")).alias("document_type"),
        f(F.coalesce(F.col("j.sender"), F.col("j.sender_raw"))).alias("sender_raw"),
        f(_iso_date(F.col("j.document_date"))).alias("document_date"),
        f(F.coalesce(amounts, F.array().cast(T.ArrayType(_AMOUNT)))).alias("dollar_amounts"),
        f(F.coalesce(F.col("j.action_required").try_cast("boolean"), F.lit(False))).alias("action_required"),
        f(F.col("j.action_description")).alias("action_description"),
        f(F.col("j.summary")).alias("summary"),
        f(F.col("j.addressee_name")).alias("addressee_name"),
        f(F.coalesce(F.col("j.mail_owner"), F.lit("unknown"))).alias("mail_owner"),
        f(F.col("input_tokens") + F.col("output_tokens")).cast("int").alias("tokens_used"),
        F.col("responded_ts").alias("enriched_ts"),
    )


def parse_transactions(responses: DataFrame) -> DataFrame:
    """Items of per-chunk replies; per statement the first copy of each (date, payee, amount) survives.

    Overlapping chunks repeat items; order is chunk then array position.  A reply that is no JSON array has no items; an
    element that is no object is skipped.
    """
    r = latest_per_key(responses.filter(F.col("kind") == "transactions"), ["document_id", "chunk_no"],
                       [F.col("responded_ts").desc_nulls_last(), F.col("response_text").desc()])
    items = r.select("document_id", "chunk_no", F.posexplode(one_array(strip_fences(F.col("response_text")))).alias("position", "item"))
    x = items.where(F.col("item").startswith("{")).select("document_id", "chunk_no", "position",
                                                          F.from_json("item", TRANSACTION_ITEM).alias("it"))
    payee_key = F.lower(F.trim(F.col("it.payee")))
    w = Window.partitionBy("document_id", F.col("it.date"), payee_key, F.col("it.amount")).orderBy("chunk_no", "position")
    first = x.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    ttype = F.lower(F.trim(F.col("it.type")))
    return first.select(
        F.col("document_id").cast("bigint"), _iso_date(F.col("it.date")).alias("transaction_date"),
        F.trim(F.col("it.payee")).alias("payee"), F.col("it.amount").alias("amount"),
        F.when(ttype.isin("debit", "credit"), ttype).alias("transaction_type"),
        F.col("chunk_no").cast("int"), F.col("position").cast("int"),
    )


def payee_spellings(payees: DataFrame, threshold: float = 0.7) -> DataFrame:
    """For each spelling of a payee, the most frequent spelling that is like it.

    ``payees`` has a row per payment with its ``payee``.  Case and runs of white space do not count; empty names and NULLs
    are left out.  Two spellings are alike if they share enough of their three-character sequences; one under three
    characters is like no other.  Of equally frequent ones the longest counts, then the first in code-point order.  A
    spelling's likely payee may itself have another one: links are not followed.
    """
    spelling = F.trim(F.regexp_replace(F.lower("payee"), r"(?U)\s+", " "))
    counted = payees.select(spelling.alias("spelling")).where("spelling <> ''").groupBy("spelling").agg(
        F.count(F.lit(1)).alias("transaction_count"))
    grams = F.transform(F.sequence(F.lit(1), F.length("spelling") - 2), lambda i: F.substring(F.col("spelling"), i, F.lit(3)))
    # a spelling's name in the comparison sorts by preference, so the likeliest payee is the least of those alike
    name = F.struct((-F.col("transaction_count")).alias("n"), (-F.length("spelling")).alias("length"), "spelling")
    sets = counted.where(F.length("spelling") >= 3).select(name.alias("id"), F.array_distinct(grams).alias("items"))
    best = similar_sets(sets, threshold).where(F.col("other") < F.col("id")).groupBy(F.col("id.spelling").alias("spelling")).agg(
        F.min(F.struct("other", "similarity")).alias("best"))
    return counted.join(best, "spelling", "left").select(
        "spelling", "transaction_count", F.coalesce("best.other.spelling", "spelling").alias("likely_payee"),
        F.coalesce("best.similarity", F.lit(1.0)).alias("similarity"))


def transaction_reply_errors(responses: DataFrame) -> DataFrame:
    """Documents with at least one transaction reply that is not a JSON array."""
    t = responses.filter(F.col("kind") == "transactions")
    bad = one_array(strip_fences(F.col("response_text"))).isNull()
    return t.filter(bad).select("document_id").distinct()


def apply_actions(enrichments: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set completion marks from user updates; returns ``(enrichment actions, rejected updates)``.

    The last update per document wins; a completed mark takes the update's
    time, an uncompleted one clears it; blank notes become NULL.
    """
    last = latest_per_key(updates, ["document_id"], [F.col("now").desc_nulls_last()])
    known = enrichments.select("document_id").distinct()
    rejects = updates.join(known, "document_id", "left_anti")
    j = enrichments.select("document_id").join(last, "document_id", "left")
    has = F.col("now").isNotNull() | F.col("completed").isNotNull()
    notes = F.when(F.length(strip_ws(F.col("notes"))) > 0, F.col("notes"))
    return j.select(
        "document_id",
        F.when(has, F.coalesce(F.col("completed"), F.lit(False))).otherwise(F.lit(False)).alias("action_completed"),
        F.when(has & F.col("completed"), F.col("now")).alias("action_completed_ts"),
        F.when(has, notes).alias("action_notes"),
    ), rejects


# --------------------------------------------------------------------------------------------
# Marts
# --------------------------------------------------------------------------------------------

def amounts_total(amounts: Column) -> Column:
    """Sum of the non-NULL values of ``dollar_amounts``; NULL when there are none."""
    vals = F.filter(F.transform(amounts, lambda a: a["value"]), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0).cast("decimal(22,2)"), lambda acc, v: (acc + v).cast("decimal(22,2)"),
                        lambda acc: acc.cast("decimal(22,2)"))
    return F.when(F.size(vals) > 0, total)


def stage_mail(docs: DataFrame, enrichments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    e = enrichments.filter(F.col("parse_ok")).drop("parse_ok")
    j = docs.filter(F.col("extraction_status") == "complete").select("id").join(
        e.withColumnRenamed("document_id", "id"), "id", "left")
    sender = F.when(F.length(strip_ws(F.col("sender_raw"))) > 0, strip_ws(F.col("sender_raw")))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("document_date"))
    return j.select(
        F.col("id").cast("bigint"), F.coalesce(F.col("document_type"), F.lit("unknown")).alias("document_type"),
        F.coalesce(sender, F.lit("Unknown Sender")).alias("sender"), "document_date",
        F.coalesce(F.col("dollar_amounts"), F.array().cast(T.ArrayType(_AMOUNT))).alias("dollar_amounts"),
        F.coalesce(F.col("action_required"), F.lit(False)).alias("action_required"), "summary",
        F.coalesce(days.between(0, 30), F.lit(False)).alias("is_recent"),
        F.year("document_date").alias("year"), F.month("document_date").alias("month"),
    )


def action_inbox(stg: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Action-required documents with age bucket, amount owed and a recency rank.

    The rank is a global order, computed without a single-partition window:
    rows are ranked within their date, and each date adds the count of rows
    on later dates (a small per-date table).
    """
    d = stg.filter(F.col("document_date").isNotNull() & F.col("action_required"))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("document_date"))
    bucket = (F.when(days <= 7, "This Week").when(days <= 30, "This Month").when(days <= 90, "Last 90 Days")
              .otherwise("Older"))
    d = d.select("id", "sender", "document_type", "document_date", days.cast("int").alias("days_old"),
                 bucket.alias("age_bucket"), amounts_total(F.col("dollar_amounts")).alias("total_amount"))
    within = d.withColumn("_r", F.row_number().over(Window.partitionBy("document_date").orderBy("id")))
    per_date = d.groupBy("document_date").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.orderBy(F.col("document_date").desc())
                                                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return within.join(offsets.select("document_date", "_before"), "document_date").select(
        "id", "sender", "document_type", "document_date", "days_old", "age_bucket", "total_amount",
        (F.col("_before") + F.col("_r")).cast("int").alias("inbox_rank"))


def sender_rollup(stg: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    billed = F.when(F.col("document_type").isin(BILLED_TYPES), F.coalesce(amounts_total(F.col("dollar_amounts")),
                                                                          F.lit(0).cast("decimal(22,2)")))
    g = stg.groupBy("sender", "document_type").agg(
        F.count(F.lit(1)).alias("document_count"), F.min("document_date").alias("first_date"),
        F.max("document_date").alias("last_date"), F.count_if(F.col("action_required")).alias("action_count"),
        F.sum(billed).alias("_billed"),
    )
    since = F.datediff(F.lit(as_of).cast("date"), F.col("last_date"))
    return g.select(
        "sender", "document_type", "document_count", "first_date", "last_date", "action_count",
        since.cast("int").alias("days_since_last"), (since <= 90).alias("is_active"),
        F.coalesce(F.col("_billed"), F.lit(0)).cast("decimal(22,2)").alias("billed_total"),
    )


def payee_totals(txns: DataFrame, enrichments: DataFrame, patterns: list[str], transaction_type: str = "debit",
                 owner: str | None = None, k: int = 50) -> DataFrame:
    """Totals per lower-trimmed payee for payees containing any pattern; the top ``k`` by total."""
    payee = F.lower(F.trim(F.col("payee")))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | payee.contains(F.lit(p.lower()))
    t = txns.filter((F.col("transaction_type") == transaction_type) & cond)
    if owner is not None:
        t = t.join(enrichments.filter(F.col("mail_owner") == owner).select("document_id"), "document_id", "left_semi")
    g = t.groupBy(payee.alias("payee")).agg(F.sum("amount").cast("decimal(22,2)").alias("total"),
                                            F.count(F.lit(1)).alias("transaction_count"))
    return g.orderBy(F.col("total").desc(), F.col("payee").asc()).limit(k)


def answer_context(results: DataFrame, stg: DataFrame, n: int = 10) -> DataFrame:
    """One text block per query from its first ``n`` ranked documents."""
    r = results.filter(F.col("rank") <= n).join(stg.withColumnRenamed("id", "document_id"), "document_id", "left")
    amounts = F.array_join(F.transform(F.col("dollar_amounts"), lambda a: F.concat_ws(
        ": ", a["label"], F.concat(F.lit("$"), a["value"].cast("string")))), "; ")
    line = F.format_string(
        "[%s] %s from %s dated %s. %s Amounts: %s. Action required: %s.",
        F.col("rank").cast("string"), F.coalesce(F.col("document_type"), F.lit("unknown")),
        F.coalesce(F.col("sender"), F.lit("Unknown Sender")),
        F.coalesce(F.col("document_date").cast("string"), F.lit("unknown date")),
        F.coalesce(F.col("summary"), F.lit("")), F.coalesce(F.nullif(amounts, F.lit("")), F.lit("none")),
        F.when(F.col("action_required"), "yes").otherwise("no"),
    )
    g = r.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("_l"),
                                  F.count(F.lit(1)).alias("result_count"))
    return g.select("query_id", "result_count", F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("context"))


# --------------------------------------------------------------------------------------------
# Full-text postings and keyword search
# --------------------------------------------------------------------------------------------

def terms(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits, stop words removed."""
    stops = F.array(*[F.lit(w) for w in STOP_WORDS])
    toks = F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)
    return F.filter(toks, lambda t: ~F.array_contains(stops, t))


def text_postings(docs: DataFrame, id_col: str = "id", text_col: str = "raw_text") -> DataFrame:
    """``(term, document_id, tf)`` for every document with text."""
    d = docs.filter(F.length(F.col(text_col)) > 0)
    t = d.select(F.col(id_col).alias("document_id"), F.explode(terms(F.col(text_col))).alias("term"))
    return t.groupBy("term", "document_id").agg(F.count(F.lit(1)).cast("int").alias("tf")).select(
        "term", F.col("document_id").cast("bigint"), "tf")


def text_digests(docs: DataFrame) -> DataFrame:
    """``(id, digest)`` of the text that each document's postings are built from."""
    return docs.select("id", F.md5(F.coalesce("raw_text", F.lit(""))).alias("digest"))


def changed_documents(docs: DataFrame, previous: DataFrame) -> DataFrame:
    """Documents that are new or whose text differs from the digests in ``previous``."""
    changed = text_digests(docs).join(previous, ["id", "digest"], "left_anti").select("id")
    return docs.join(changed, "id", "left_semi")


def refresh_postings(postings: DataFrame, docs: DataFrame, previous: DataFrame) -> DataFrame:
    """Recompute the postings of changed documents only and keep the rest; ``previous`` holds the old text digests."""
    changed = changed_documents(docs, previous)
    kept = postings.join(changed.select(F.col("id").alias("document_id")), "document_id", "left_anti")
    return kept.select("term", "document_id", "tf").unionByName(text_postings(changed))


GRAM = 3


def _grams(text: Column, n: Column) -> Column:
    """Distinct substrings of length ``n`` of a text; none if it is shorter."""
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, n)))


def containing_documents(texts: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, document_id)`` where the text ``h`` contains the non-empty query ``q``.

    Only the three-letter pieces that some query has are kept of each text, and only with its id.  The piece of a query
    that the fewest texts have names its candidates, whose texts are then searched for the whole query.  Queries of one
    or two letters are a piece themselves.
    """
    wanted = queries.filter(F.length("q") > 0).select(
        "query_id", "q", F.explode(_grams(F.col("q"), F.least(F.length("q"), F.lit(GRAM)))).alias("g"))
    pieces = texts.select("document_id", F.explode(F.concat(
        *[_grams(F.col("h"), F.lit(n)) for n in range(1, GRAM + 1)])).alias("g")).join(
        wanted.select("g").distinct(), "g", "left_semi")
    counts = pieces.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    rarest = wanted.join(counts, "g", "left").groupBy("query_id", "q").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "g")).alias("r")).select("query_id", "q", "r.g")
    return rarest.join(pieces, "g").join(texts, "document_id").filter(F.col("h").contains(F.col("q"))).select(
        "query_id", "document_id").distinct()


def keyword_search(postings: DataFrame, stg: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` enriched documents per query.

    A document matches when its postings hold every query term, or its
    sender or summary contains the whole query as a literal,
    case-insensitive substring.
    """
    q = queries.select("query_id", F.lower(F.col("query")).alias("q"))
    qt = q.select("query_id", F.explode(F.array_distinct(terms(F.col("q")))).alias("term"))
    n_terms = qt.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n_terms"))
    enriched = stg.select(F.col("id").alias("document_id"), "sender", "summary", "document_date")
    # a document with all terms has the query's rarest one, so common terms bring no documents and are only looked up
    wanted = postings.join(qt.select("term").distinct(), "term", "left_semi").join(
        enriched.select("document_id"), "document_id", "left_semi")
    counts = wanted.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarest = qt.join(counts, "term", "left").groupBy("query_id").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).alias("r")).select("query_id", "r.term")
    by_term = rarest.join(wanted, "term").select("query_id", "document_id", F.lit(False).alias("contains"))
    # substring matches on sender or summary
    hay = enriched.select("document_id", F.lower(F.concat_ws("\u0000", F.col("sender"), F.col("summary"))).alias("h"))
    sub = containing_documents(hay, q).withColumn("contains", F.lit(True))
    candidates = by_term.unionByName(sub).groupBy("query_id", "document_id").agg(F.max("contains").alias("contains"))
    scored = candidates.join(qt, "query_id", "left").join(wanted, ["term", "document_id"], "left").groupBy(
        "query_id", "document_id", "contains").agg(F.sum("tf").cast("bigint").alias("score"), F.count("tf").alias("_matched"))
    res = scored.join(n_terms, "query_id", "left").filter(F.col("contains") | (F.col("_matched") == F.col("_n_terms"))).join(
        enriched.select("document_id", "document_date"), "document_id")
    w = Window.partitionBy("query_id").orderBy(F.coalesce(F.col("score"), F.lit(0)).desc(),
                                               F.col("document_date").desc_nulls_last(), F.col("document_id").asc())
    return res.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("query_id").cast("bigint"), F.col("rank").cast("int"), F.col("document_id").cast("bigint"),
        F.coalesce(F.col("score"), F.lit(0)).cast("bigint").alias("score"))


# --------------------------------------------------------------------------------------------
# Audit log and freshness
# --------------------------------------------------------------------------------------------

def processing_outcomes(docs: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """``(document_id, stage, status, message)`` per document for extraction, enrichment and itemisation."""
    routed = route_extraction(pages).select("document_id", F.col("extraction_status").alias("_routed"))
    ex = docs.select(F.col("id").alias("document_id"), "extraction_status").join(routed, "document_id", "left")
    status = F.when(F.col("extraction_status") == "pending", F.coalesce(F.col("_routed"), F.lit("pending"))).otherwise(
        F.col("extraction_status"))
    extraction = ex.select("document_id", F.lit("extraction").alias("stage"), status.alias("status"),
                           F.concat(F.lit("extraction "), status).alias("message"))
    enr = parse_enrichments(responses)
    complete = docs.filter(F.col("extraction_status") == "complete").select(F.col("id").alias("document_id"))
    e = complete.join(enr.select("document_id", "parse_ok"), "document_id", "left")
    e_status = F.when(F.col("parse_ok").isNull(), "skipped").when(F.col("parse_ok"), "success").otherwise("error")
    enrichment = e.select("document_id", F.lit("enrichment").alias("stage"), e_status.alias("status"),
                          F.when(~F.col("parse_ok"), F.lit("reply is not valid JSON"))
                          .otherwise(F.concat(F.lit("enrichment "), e_status)).alias("message"))
    statements = enr.filter(F.col("parse_ok") & (F.col("document_type") == "statement")).select("document_id")
    bad = transaction_reply_errors(responses).withColumn("_bad", F.lit(True))
    t = statements.join(bad, "document_id", "left")
    t_status = F.when(F.col("_bad"), "error").otherwise("success")
    transactions = t.select("document_id", F.lit("transactions").alias("stage"), t_status.alias("status"),
                            F.when(F.col("_bad"), F.lit("a chunk reply is not valid JSON"))
                            .otherwise(F.lit("transactions parsed")).alias("message"))
    return extraction.unionByName(enrichment).unionByName(transactions)


def freshness(docs: DataFrame, as_of) -> DataFrame:
    """Newest ``ingest_ts``: pass within 7 days, warn within 30, else error."""
    return Q.freshness(docs, F.col("ingest_ts"), as_of, 7 * 86400, 30 * 86400, 86400, "mail_documents", "age_days")


# --------------------------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------------------------

def _docs(spark, root):
    return read_table(spark, root, "mail_documents")


def _responses(spark, root):
    return read_table(spark, root, "mail_responses")


def _pages(spark, root):
    return read_table(spark, root, "mail_pages")


def _stg(spark, root, as_of=DEFAULT_AS_OF):
    return stage_mail(_docs(spark, root), parse_enrichments(_responses(spark, root)), as_of)


def job_assemble_text(spark, root):
    return assemble_text(_pages(spark, root))


def _written(spark, df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")


def job_route_extraction(spark, root, run_id: str = "route_extraction"):
    """Route pending documents, merge their text and status into the document table, and log each outcome."""
    folder = run_folder(spark, "route_extraction")
    routed = _written(spark, route_extraction(_pages(spark, root)), folder, "routed")
    batch = routed.select(F.col("document_id").alias("id"), F.col("text").alias("raw_text"), "extraction_method",
                          "extraction_status")
    _written(spark, upsert(_docs(spark, root), batch, ["id"], [F.lit(1)],
                           ["raw_text", "extraction_method", "extraction_status"]), folder, "documents")
    outcomes = routed.select("document_id", F.lit("extraction").alias("stage"),
                             F.col("extraction_status").alias("status"), F.col("extraction_method").alias("message"))
    processing_log(outcomes, run_id).write.mode("append").parquet(f"{folder}/processing_log")
    return routed


def job_redact_pii(spark, root):
    return redact_documents(_docs(spark, root))


def job_enrichment_requests(spark, root):
    return enrichment_requests(_docs(spark, root))


def job_parse_enrichments(spark, root, run_id: str = "parse_enrichments", folder: str | None = None):
    """Parse the replies, upsert them by document id into the standing table, and log the new ones that are not valid JSON."""
    folder = folder or state_folder(spark, "enrichments", root)
    tables = StandingTables(spark, folder)
    parsed, known = parse_enrichments(_responses(spark, root)), tables.read("enrichments")
    stored = tables.write("enrichments", parsed if known is None else replace_keys(known, parsed, ["document_id"]).select(parsed.columns))
    invalid = stored.filter(~F.col("parse_ok"))
    if known is not None:
        invalid = unseen(invalid, known, ["document_id", "enriched_ts"])
    failures = invalid.select(
        "document_id", F.lit("enrichment").alias("stage"), F.lit("error").alias("status"),
        F.lit("reply is not a JSON object").alias("message"))
    processing_log(failures, run_id).write.mode("append").parquet(f"{folder}/processing_log")
    return stored


def job_statement_chunks(spark, root):
    return statement_chunks(_docs(spark, root), parse_enrichments(_responses(spark, root)))


def job_parse_transactions(spark, root, folder: str | None = None):
    """Itemize statement replies and replace every transaction of each reprocessed statement in the standing table."""
    tables = StandingTables(spark, folder or state_folder(spark, "bank_transactions", root))
    responses = _responses(spark, root)
    txns, known = parse_transactions(responses), tables.read("transactions")
    reprocessed = responses.filter(F.col("kind") == "transactions").select("document_id")
    return tables.write("transactions", txns if known is None else replace_groups(
        known, txns, reprocessed, "document_id").select(txns.columns))


def job_stage_mail(spark, root, as_of: str = DEFAULT_AS_OF):
    return _stg(spark, root, as_of)


def job_action_inbox(spark, root, as_of: str = DEFAULT_AS_OF):
    return action_inbox(_stg(spark, root, as_of), as_of)


def job_sender_rollup(spark, root, as_of: str = DEFAULT_AS_OF):
    return sender_rollup(_stg(spark, root, as_of), as_of)


def job_text_postings(spark, root, folder: str | None = None):
    """Keep the standing postings current: a first run builds them, later ones redo only changed documents."""
    tables, docs = StandingTables(spark, folder or state_folder(spark, "postings", root)), _docs(spark, root)
    known, digests = tables.read("postings"), tables.read("digests")
    fresh = text_postings(docs) if known is None or digests is None else refresh_postings(known, docs, digests)
    postings = tables.write("postings", fresh)
    tables.write("digests", text_digests(docs))
    return postings


def job_payee_totals(spark, root, patterns: tuple[str, ...] = ("market",), transaction_type: str = "debit",
                     owner: str | None = None):
    r = _responses(spark, root)
    return payee_totals(parse_transactions(r), parse_enrichments(r), list(patterns), transaction_type, owner)


def job_processing_log(spark, root, run_id: str = "run"):
    out = processing_outcomes(_docs(spark, root), _pages(spark, root), _responses(spark, root))
    return processing_log(out, run_id).select("document_id", "stage", "status", "message", "run_id")


def job_mail_freshness(spark, root, as_of: str = DEFAULT_AS_OF + " 00:00:00"):
    return freshness(_docs(spark, root), as_of)


def mail_document_run(spark: SparkSession, docs: DataFrame, pages: DataFrame, responses: DataFrame, folder: str,
                      run_id: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole corpus run: extraction, redaction, enrichment, itemisation, marts, search index and log.

    Each stage is written below ``folder``; pending documents take the text
    chosen by extraction routing and are merged into the document table by
    id.  Transactions replace all rows of every reprocessed statement.
    Returns ``(stage, rows)`` per written table.
    """
    rows = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        """Write a table, count its rows on the way, and hand it on as written, so that nothing is computed twice."""
        written = Observation(name)
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{folder}/{name}")
        rows.append((name, written.get["rows"]))
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    routed = route_extraction(pages).select(
        F.col("document_id").alias("id"), F.col("text").alias("raw_text"), "extraction_method", "extraction_status")
    documents = keep("documents", upsert(docs, routed, ["id"], [F.lit(1)], ["raw_text", "extraction_method", "extraction_status"]))
    keep("redactions", redact_documents(documents))
    keep("enrichment_requests", enrichment_requests(documents))
    enrichments = keep("enrichments", parse_enrichments(responses))
    keep("statement_chunks", statement_chunks(documents, enrichments))
    txns = parse_transactions(responses)
    reprocessed = enrichments.filter(F.col("parse_ok") & (F.col("document_type") == "statement")).select("document_id")
    keep("bank_transactions", replace_groups(txns.limit(0), txns, reprocessed, "document_id"))
    stg = keep("stg_mail", stage_mail(documents, enrichments, as_of))
    keep("action_inbox", action_inbox(stg, as_of))
    keep("sender_rollup", sender_rollup(stg, as_of))
    keep("postings", text_postings(documents))
    keep("processing_log", processing_log(processing_outcomes(docs, pages, responses), run_id))
    return spark.createDataFrame(rows, "stage string, rows long")


def job_mail_document_run(spark, root):
    folder = run_folder(spark, "mail_document_run")
    return mail_document_run(spark, _docs(spark, root), _pages(spark, root), _responses(spark, root), folder,
                             run_id=folder.rsplit("/", 1)[-1])
