"""Secret spans against the plain reading of the rules; all credentials are made up."""

import hashlib

from hazardgeo.llm.secret_scan import find_secrets, mask_secrets, scan_secrets, scan_unseen

# Made-up credentials.
KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", "é password = 'hunter2hunter2'", f"x{KEY} y", "token: token: abcdefghijklmnop", "api-key: abcdefghijklmnop",
    "API_KEY=" + "a1" * 10, "deadbeef" * 2 + "g" + "0" * 15, "ſecret=abcdefghijklmnop",
]


def test_spans_are_in_code_points_and_in_order():
    assert find_secrets(TEXTS[2]) == ["assign:2:28"]
    assert find_secrets(TEXTS[3]) == [f"access:1:{1 + len(KEY)}"]
    assert find_secrets(TEXTS[4]) == []  # the first word takes the second, which is too short
    assert find_secrets(TEXTS[5]) == []
    assert find_secrets(TEXTS[6]) == ["assign:0:28", "hex:8:28"]
    assert find_secrets(TEXTS[7]) == ["hex:0:16"]
    assert find_secrets(TEXTS[8]) == []


def test_each_text_is_scanned_once_and_found_in_every_row(spark, work_dir):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(TEXTS * 3)] + [(None, TEXTS[2], None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, blob string, spans string")
    found = scan_secrets(docs, f"{work_dir}/ledger").collect()
    assert sorted((str(r.doc_id), r.secret_spans) for r in found) == sorted((str(i), find_secrets(t or "")) for i, t, *_ in rows)
    ledger = spark.read.parquet(f"{work_dir}/ledger")
    assert ledger.count() == len({t or "" for t in TEXTS})
    more = spark.createDataFrame([(99, "new text"), (100, TEXTS[3])], "doc_id long, text string")
    assert scan_unseen(more, f"{work_dir}/ledger").count() == len({t or "" for t in TEXTS}) + 1
    assert hashlib.sha256(b"new text").hexdigest() in {r.blob for r in spark.read.parquet(f"{work_dir}/ledger").collect()}


def test_no_rows(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_masks_replace_secrets_only(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS, f"{KEY} and {KEY}, é"])), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[2] == "é <assign>'"
    assert masked[3] == "x<access> y"
    assert masked[6] == "<assign>"
    assert masked[7] == "<hex>g" + "0" * 15
    assert masked[9] == "<access> and <access>, é"
    assert [masked[i] for i in (0, 1, 4, 5, 8)] == [TEXTS[i] for i in (0, 1, 4, 5, 8)]
