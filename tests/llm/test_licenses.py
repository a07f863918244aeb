"""Licence scans against plain patterns, and templates with and without their optional wording."""

import random
import re

import pytest
from pyspark.sql import functions as F

from panelforge.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(spark, documents, **templates):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(documents)], "doc_id long, text string, places string, label int")
    rows = docs.select("doc_id", licenses.license_places(F.col("text"), **templates).alias("found")).orderBy("doc_id").collect()
    return [(r["found"]["n_words"], [(p["label"], p["start"], p["end"]) for p in r["found"]["places"]]) for r in rows]


def test_names_against_plain_search(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "Licence", "mit-license", "CC", "by", "\n", "é", "GNU General\tPublic", "apache", "_", "x", "\0", "ß9"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", ", "]) for _ in range(40)) for _ in range(300)] + [None, "", "cc", "cc by " * 30_000]
    expected = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [
            (label, k, k + len(name.split())) for k in range(len(words)) for name, label in licenses.NAMES.items()
            if words[k : k + len(name.split())] == name.split()
        ]
        expected.append((len(words), sorted(found, key=lambda p: (p[1], p[2]))))
    assert scan(spark, texts, texts={}) == expected


def test_templates(spark):
    template = {"t": "You may use [[and [[also]] change]] this, thanks to {{2}}. No warranty"}
    texts = [
        "Intro. YOU MAY USE THIS, thanks to: no warranty!", "you may use and also change this thanks to A B no warranty", "You may use and change this thanks to X no warranty",
        "you may use also this thanks to no warranty", "you may use this thanks to A B C no warranty", "you may use this, kind thanks to A no warranty", "you may use this thanks to A no",
    ]
    assert [len(places) for _, places in scan(spark, texts, names={}, texts=template)] == [1, 1, 1, 0, 0, 0, 0]
    with pytest.raises(ValueError):
        licenses.Template("[[maybe]] this")


def test_every_template_accepts_its_own_wording(spark):
    plain = {label: re.sub(r"\[\[|\]\]|\{\{\d+\}\}", " ", text) for label, text in licenses.read_templates().items()}
    found = scan(spark, [f"x\n{t} y" for t in plain.values()])
    assert all(any(p[0] == label and p[1] == 1 for p in places) for label, (_, places) in zip(plain, found))
