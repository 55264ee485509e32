"""Guest survey alert mail to typed review rows.

A landed message body holds one to five reviews, either as an HTML table
(``tr.row-data`` cells, optionally followed by a ``tr.comments-row``) or as
plain lines ending with ``Go to survey``.  Both layouts are parsed with
native string and array expressions per message (``regexp_extract_all``,
``split``, ``transform``), so parsing is a narrow map over the messages: no
Python on the executors, no shuffle, and every message is read whole.

Rules kept from the source alerts:

- The report date comes from the file name, else the ``Report Date:`` line;
  a message with neither is skipped.
- HTML: a blank channel cell means In-store, anything else Other.  Text:
  a line ``Other`` in place of the transaction time means Other, with or
  without a transaction line after it.
- A missing or unparsable response time, or a non-integer score, drops the
  review; a blank score is NULL; an unparsable transaction time is NULL.
- A comment belongs to the review it follows and stops at the next review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import iso_date_in, leading_pc, parse_datetime, strip_ws
from storelens.session import materialize

# Prompt lines the alert prints before a comment; they are not comment text.
PROMPTS = ["Please tell us more about your visit", "What could we have done better?"]
TERMINATOR = "Go to survey"
STORE_LINE = r"^\d{6}\s*-\s*\S"


def filter_mail(mail: DataFrame, subject: str | None, sender: str | None, start: Column, end: Column) -> DataFrame:
    """Messages whose subject contains ``subject`` or whose lower-cased sender
    contains ``sender``, received in [start, end)."""
    cond = F.lit(False)
    if subject:
        cond = cond | F.col("subject").contains(subject)
    if sender:
        cond = cond | F.lower("sender").contains(sender.lower())
    return mail.filter(cond & (F.col("received_at") >= start) & (F.col("received_at") < end))


def _html_text(c: Column) -> Column:
    """Cell markup to text: tags removed, common entities decoded, stripped."""
    v = F.regexp_replace(c, r"<[^>]*>", "")
    for ent, ch in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                    ("&amp;", "&")):
        v = F.replace(v, F.lit(ent), F.lit(ch))
    return strip_ws(v)


def report_date(file_name: Column, body: Column) -> Column:
    line = F.regexp_extract(body, r"Report Date:\s*(\d{1,2}/\d{1,2}/\d{4})", 1)
    return F.coalesce(iso_date_in(file_name), F.when(line != "", F.try_to_date(line, "M/d/yyyy")))


def _html_reviews(mail: DataFrame) -> DataFrame:
    row = r'(?s)<tr[^>]*class="row-data"[^>]*>(.*?)</tr>(\s*<tr[^>]*class="comments-row"[^>]*>(.*?)</tr>)?'
    rows = F.regexp_extract_all("body", F.lit(row), 1)
    notes = F.regexp_extract_all("body", F.lit(row), 3)
    # Cells are split inside the generator, so later steps read a plain
    # array column instead of re-running the extraction at every use.
    recs = F.transform(F.arrays_zip(rows.alias("r"), notes.alias("c")), lambda z: F.struct(
        F.transform(F.regexp_extract_all(z["r"], F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1), _html_text).alias("cells"),
        _html_text(z["c"]).alias("comment")))
    t = mail.select("message_id", "received_at", "body_hash", "report_date", F.posexplode(recs).alias("review_pos", "z"))
    t = t.select("message_id", "review_pos", "received_at", "body_hash", "report_date", "z.cells", "z.comment")
    t = t.filter((F.size("cells") >= 8) & F.get("cells", 0).rlike(STORE_LINE))
    channel = F.when(F.get("cells", 1) == "", "In-store").otherwise("Other")
    return t.select(
        "message_id", "review_pos", "received_at", "body_hash", "report_date",
        F.get("cells", 0).alias("restaurant_address"), channel.alias("order_channel"),
        F.when(channel == "In-store", parse_datetime(F.get("cells", 2))).alias("transaction_datetime"),
        parse_datetime(F.get("cells", 3)).alias("response_datetime"),
        F.get("cells", 4).alias("osat_text"), F.get("cells", 5).alias("ltr_text"),
        F.get("cells", 6).alias("accuracy"), F.nullif("comment", F.lit("")).alias("comment"))


def _first_store_line(lines: Column) -> Column:
    """Index of the first store line of a record (a store line inside a
    comment comes later and does not start a record)."""
    return F.array_min(F.filter(F.transform(lines, lambda x, i: F.when(x.rlike(STORE_LINE), i)),
                                lambda i: i.isNotNull()))


def _text_reviews(mail: DataFrame) -> DataFrame:
    chunks = F.split("body", rf"\n[ \t]*{TERMINATOR}[ \t]*(?=\n|$)")
    # Each record's lines and the position of its store line are computed
    # inside the generator, once per record.
    recs = F.transform(F.transform(chunks, lambda ch: F.transform(F.split(ch, "\n"), strip_ws)),
                       lambda ls: F.struct(ls.alias("lines"), _first_store_line(ls).alias("s")))
    t = mail.select("message_id", "received_at", "body_hash", "report_date", F.posexplode(recs).alias("review_pos", "z"))
    t = t.select("message_id", "review_pos", "received_at", "body_hash", "report_date", "z.lines", "z.s")
    t = t.filter(F.col("s").isNotNull())

    def ln(k: int) -> Column:
        return F.get("lines", F.col("s") + F.col("shift") + k)

    other = F.get("lines", F.col("s") + 1) == "Other"
    extra = other & parse_datetime(F.get("lines", F.col("s") + 2)).isNotNull() \
        & parse_datetime(F.get("lines", F.col("s") + 3)).isNotNull()
    t = t.withColumn("other", F.coalesce(other, F.lit(False))).withColumn(
        "shift", F.when(F.coalesce(extra, F.lit(False)), 1).otherwise(0))
    rest = F.slice("lines", F.col("s") + F.col("shift") + 7, F.size("lines"))
    prompts = F.array(*[F.lit(p) for p in PROMPTS])
    body_start = F.array_min(F.filter(
        F.transform("rest", lambda x, i: F.when((x != "") & ~F.array_contains(prompts, x), i)),
        lambda i: i.isNotNull()))
    t = t.withColumn("rest", rest).withColumn("b", body_start)
    comment_lines = F.filter(F.slice("rest", F.coalesce(F.col("b"), F.size("rest")) + 1, F.size("rest")),
                             lambda x: x != "")
    comment = F.nullif(F.array_join(F.when(F.col("b").isNotNull(), comment_lines), " "), F.lit(""))
    return t.select(
        "message_id", "review_pos", "received_at", "body_hash", "report_date",
        F.get("lines", F.col("s")).alias("restaurant_address"),
        F.when(F.col("other"), "Other").otherwise("In-store").alias("order_channel"),
        F.when(~F.col("other"), parse_datetime(F.get("lines", F.col("s") + 1))).alias("transaction_datetime"),
        parse_datetime(ln(2)).alias("response_datetime"),
        ln(3).alias("osat_text"), ln(4).alias("ltr_text"), ln(5).alias("accuracy"),
        comment.alias("comment"))


def _score(text: Column) -> Column:
    return strip_ws(text).try_cast("int")


def parse_survey_mail(mail: DataFrame) -> DataFrame:
    """One row per review found in the messages, with raw location text, typed
    times and scores, and its source (message, position)."""
    m = mail.select("message_id", "received_at", "body", F.sha2("body", 256).alias("body_hash"),
                    report_date(F.col("file_name"), F.col("body")).alias("report_date"))
    m = m.filter(F.col("report_date").isNotNull())
    is_html = F.col("body").contains("<table") | F.col("body").contains("<div")
    parsed = _html_reviews(m.filter(is_html)).unionByName(_text_reviews(m.filter(~is_html)))
    osat_blank = F.coalesce(strip_ws("osat_text") == "", F.lit(True))
    ltr_blank = F.coalesce(strip_ws("ltr_text") == "", F.lit(True))
    ok = (F.col("response_datetime").isNotNull()
          & (osat_blank | _score(F.col("osat_text")).isNotNull())
          & (ltr_blank | _score(F.col("ltr_text")).isNotNull()))
    return (parsed.filter(ok)
            .withColumn("osat", F.when(~osat_blank, _score(F.col("osat_text"))))
            .withColumn("ltr", F.when(~ltr_blank, _score(F.col("ltr_text"))))
            .drop("osat_text", "ltr_text"))


def attach_store(parsed: DataFrame, stores: DataFrame) -> DataFrame:
    """``pc_number`` from the location: its leading store number when the
    dimension knows it, else the store the location text resolves to.
    Only the locations without a known leading number go through the
    resolver, and it sees each distinct spelling once."""
    from storelens.operators.stores import resolve_locations

    known = stores.select(F.col("pc_number").alias("lead_pc")).distinct()
    with_lead = parsed.withColumn("lead_pc", leading_pc("restaurant_address"))
    hit = with_lead.join(known, "lead_pc", "left_semi").withColumn("pc_number", F.col("lead_pc"))
    miss = with_lead.join(known, "lead_pc", "left_anti")
    resolved = resolve_locations(miss.select("restaurant_address"), stores, "restaurant_address")
    miss = miss.join(resolved, "restaurant_address", "left")
    return hit.unionByName(miss.select(*hit.columns)).drop("lead_pc")


def survey_reviews(mail: DataFrame, stores: DataFrame) -> DataFrame:
    """Parsed reviews with their store; reviews of unknown stores are kept
    with a NULL ``pc_number`` so constraint checks can reject them."""
    # The parsed reviews feed both store branches (known number, resolved
    # text); they are written once so each body is parsed once.
    parsed = materialize(parse_survey_mail(mail))
    return attach_store(parsed, stores).select(
        "message_id", "review_pos", "body_hash", F.col("received_at").alias("created_at"), "report_date", "pc_number",
        "restaurant_address", "order_channel", "transaction_datetime", "response_datetime", "osat", "ltr",
        "accuracy", "comment")


def unread_mail(mail: DataFrame) -> DataFrame:
    """Messages that give no review, with the reason."""
    dated = report_date(F.col("file_name"), F.col("body")).isNotNull()
    return (mail.join(parse_survey_mail(mail).select("message_id"), "message_id", "left_anti")
            .select("message_id", "received_at", "file_name",
                    F.when(dated, "no readable review").otherwise("no report date").alias("reason")))
