"""WARC archives: write pages as records and read verified records back."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import small_side, table, written
from tallyframe.session import fresh_dir

#: Begins every record; the minor version and a line break follow.
MARK = "WARC/1."
MAGIC = f"{MARK}1\r\n"
BLANK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK
RECORD_URI = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 1000


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record per row to compressed archives under ``path``.

    Of rows with equal payloads of at least 1000 bytes, the one with the
    largest id holds the payload and the others become revisit records that
    refer to it. Null html counts as empty. Line breaks in addresses are
    dropped; a null address is left out. Rows with equal ids are written each.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]", "").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    sizes = rows.where(F.col("bytes") >= REVISIT_BYTES).select("id", "digest")
    holders = sizes.groupBy(F.col("digest").alias("held")).agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sizes.join(holders, F.col("digest") == F.col("held")).where("id < refers_to")
    revisits = small_side(written(revisits.select(F.col("id").alias("revisit"), "refers_to").distinct(), "warc-revisits"))
    rows = rows.join(revisits, F.col("id") == F.col("revisit"), "left")

    again = F.col("refers_to").isNotNull()
    block = F.when(again, F.lit("")).otherwise(F.concat(F.lit(HTTP_HEAD), "payload"))
    fields = {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(f"<{RECORD_URI}"), F.col("id").cast("string"), F.lit(">")),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(again, REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit(f"<{RECORD_URI}"), F.col("refers_to").cast("string"), F.lit(">")),
        "Payload-Length": F.col("bytes").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    head = F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    record = F.concat(F.lit(MAGIC), head, F.lit(BLANK), block)
    rows.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path)


def header(name: str) -> Column:
    """A header field's value; null where it is absent."""
    value = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _reachable(chunks: pd.DataFrame) -> pd.DataFrame:
    """The chunks of one file that records share or that belong to none.

    Every place with the mark is a candidate record and names its
    successor. Pointer jumping from the file's first record doubles the known
    part of the chain each round; candidates outside it lie inside payloads.
    """
    chunks = chunks.sort_values(["block", "chunk"], ignore_index=True)
    ends = chunks["bytes"].to_numpy().cumsum() + len(MARK) * np.arange(1, len(chunks) + 1)
    starts = np.concatenate([[0], ends[:-1]])[1:] - len(MARK)
    declared = chunks["declared"].to_numpy()[1:]
    successor = starts + len(MARK) + declared
    jump = np.searchsorted(starts, successor)
    jump = np.where((declared >= 0) & (jump < len(starts)) & (np.append(starts, -1)[np.minimum(jump, len(starts))] == successor), jump, len(starts))
    jump, reached = np.append(jump, len(starts)), np.zeros(len(starts) + 1, bool)
    reached[0] = True
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if (more == reached).all():
            break
        reached, jump = more, jump[jump]
    record = np.maximum.accumulate(np.where(reached[:-1], np.arange(len(starts)), 0))
    pieces = np.bincount(record, minlength=len(starts))
    joined = np.flatnonzero(pieces[record] > 1)
    out = chunks.iloc[1:].iloc[joined][["file", "chunk"]].copy()
    out["record"] = chunks["chunk"].to_numpy()[1:][record[joined]]
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC archives under ``path``: file, head (all header lines) and block (their content).

    Files are read as text divided where a version line of any WARC 1 format
    begins, so large plain archives are read by many tasks; the pieces are
    numbered and written once. A payload may hold such a line too: only records
    that a chain of declared lengths reaches from the start of the
    file count, and what lies between belongs to them. Those few pieces are
    put together again; payloads of all others stay in their task. An archive
    without records gives no rows. Records cut off at a file's end keep what
    is there.
    """
    head = F.substring_index("value", BLANK, 1)
    chunks = (
        spark.read.option("lineSep", MARK)
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("chunk", F.monotonically_increasing_id())
    )
    chunks = written(chunks, "warc-chunks").withColumn("head", head)
    length = F.coalesce(header("Content-Length").cast("long"), F.lit(-1))
    declared = F.when((length >= 0) & F.col("head").rlike(r"\A[0-9]+\r\n"), F.octet_length("head") + len(BLANK) + length + len(BLANK)).otherwise(-1)
    sizes = chunks.select("file", "block", "chunk", F.octet_length("value").cast("long").alias("bytes"), declared.cast("long").alias("declared"))
    joined = written(sizes.groupBy("file").applyInPandas(_reachable, "file string, chunk long, record long"), "warc-joined")
    pieces = small_side(joined.select(F.col("chunk").alias("piece"), "record"))
    found = chunks.join(pieces, F.col("chunk") == F.col("piece"), "left")
    whole = found.where("record is null and value != ''").select("file", "value")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "value"))), lambda p: p["value"])
    mended = found.where("record is not null").groupBy("file", "record").agg(F.array_join(parts, MARK).alias("value")).select("file", "value")
    records = whole.unionByName(mended).withColumn("head", head)
    size = header("Content-Length").cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(BLANK) + 1, size)
    fields = F.regexp_replace("head", r"\A[^\r\n]*\r\n", "")
    return records.select("file", fields.alias("head"), block.alias("block"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archived pages: page_id, url, record_type, refers_to, payload, payload_bytes and payload_digest.

    Size and digest are those of the full payload, also for revisits, whose
    own payload is null.
    """
    page = lambda name: F.regexp_extract(header(name), rf"<{RECORD_URI}(-?\d+)>", 1)
    payload = F.substring(F.col("block"), F.instr(F.col("block").cast("string"), BLANK) + len(BLANK), F.octet_length("block"))
    records = read_records(spark, path).withColumn("record_type", header("WARC-Type"))
    records = records.withColumn("payload", F.when(F.col("record_type") == "response", payload))
    held = F.col("payload").isNotNull()
    return records.select(
        F.expr("try_cast(regexp_extract(head, '(?im)^WARC-Record-ID:[ ]*<urn:page:(-?[0-9]+)>', 1) as long)").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        "record_type",
        F.when(~held, page("WARC-Refers-To")).cast("long").alias("refers_to"),
        "payload",
        F.when(held, F.octet_length("payload")).otherwise(header("Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.regexp_extract(header("WARC-Payload-Digest"), "sha1:([0-9a-f]+)", 1)).alias("payload_digest"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and describe every record."""
    path = fresh_dir(spark, "warc")
    write_pages(table(spark, tables_dir, "pages"), path)
    return read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
