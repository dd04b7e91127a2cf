"""Fill-in-the-middle: the parts against a plain cut of the text, and the text restored from its new form."""

from __future__ import annotations

import hashlib
import random
import re

from mezze.llm import infilling

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_infill(doc_id, text, cut_share=50) -> tuple[int, str, str]:
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, cut, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or cut % 100 >= cut_share:
        return len(units), "plain", text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if order % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = infilling.infill(docs, cut_share=100)
    got = got.select("*", infilling.restored(got.text, got.form).alias("source")).collect()
    want = [plain_infill(doc_id, text, 100) for doc_id, text, _ in rows]
    assert sorted((r.n, r.form, r.text) for r in got) == sorted(want)
    assert sorted(r.source for r in got) == sorted(text or "" for _, text, _ in rows)
    return {r.form for r in got}


def test_texts_equal_a_plain_cut(spark):
    rng = random.Random(3)
    signs = ["a", "é", "\U0001f600", " ", "  ", "\n", "\t", " ", "\x1f", "$1", "\\", "<P", ">", "{2}", "\r\n", "\x85"]
    rows = [(i, "".join(rng.choices(signs, k=rng.randrange(40))), "x") for i in range(600)]
    rows += [(None, "a b c", None), (7, None, ""), (7, "", ""), (8, "holds a <M> mark", ""), (9, " \n ", "")]
    assert check(spark, rows) == {"plain", "psm", "spm"}


def test_a_very_long_text(spark):
    check(spark, [(5, "word and \n" * 700_000, ""), (6, " " * 3_000_000, ""), (7, "x" * 3_000_000, "")])


def test_share_of_cut_texts_and_empty_table(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a b c d' AS text")
    forms = {r.form: r["count"] for r in infilling.infill(docs).groupBy("form").count().collect()}
    assert 1850 < forms["plain"] < 2150 and 0.76 < forms["spm"] / (forms["spm"] + forms["psm"]) < 0.84
    assert infilling.infill(docs.limit(0)).count() == 0
