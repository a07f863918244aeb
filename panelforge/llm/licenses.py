"""Find licence wording in texts: licences named in passing, and whole licence texts and notices.

Licence texts are templates in ``license_texts``: ``[[...]]`` marks wording that may be missing, ``{{n}}`` a place for
up to ``n`` words of any kind, such as the holder's name; all other wording is mandatory. Each template is compiled into an
automaton over words. It accepts a passage only if every mandatory word is there, in order, with nothing in between;
case, punctuation and line breaks do not count.
"""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.rolling import LOWER, Words, blocks, words
from panelforge.sources.tables import read_table

# Wording that names a licence, and the label it stands for.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Letters (those beyond ASCII included) and digits make up words; all else is space.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
AS_WORDS = np.where(WORD_BYTES, LOWER, 32).astype(np.uint8)
OPENING = 3
PLACES = "array<struct<label: string, named: boolean, start: int, end: int>>"


def split_words(text: str) -> list[bytes]:
    return AS_WORDS[np.frombuffer(text.encode(), np.uint8)].tobytes().split()


class Template:
    """A template as an automaton over words.

    States are places between the template's words. ``reads[s]`` is the word that leads from ``s`` to ``s + 1`` (None:
    any word), and ``skips[s]`` are the places that can be reached from ``s`` without a word. Sets of states are
    worked out once each, when a text first leads there.
    """

    def __init__(self, markup: str):
        self.reads: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        self.opening: list[bytes] = []
        opened, plain = [], True
        for part in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", markup, re.S):
            here = len(self.reads)
            if part == "[[":
                opened.append(here)
            elif part == "]]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif part.startswith("{{"):
                self.reads += [None] * int(part[2:-2])
                for s in range(here, len(self.reads)):
                    self.skips.setdefault(s, []).append(len(self.reads))
            else:
                self.reads += split_words(part)
                if plain:
                    self.opening = self.reads[:OPENING]
            plain = False
        if not self.opening:
            raise ValueError("a licence template has to begin with mandatory wording")
        self.known = set(self.reads)
        self.first = self.closed({0})
        self.moves: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}

    def closed(self, states: set[int]) -> frozenset[int]:
        """The states and all that can be reached from them without a word."""
        todo = list(states)
        while todo:
            new = [s for s in self.skips.get(todo.pop(), []) if s not in states]
            states.update(new)
            todo += new
        return frozenset(states)

    def move(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        key = states, word if word in self.known else None
        if key not in self.moves:
            self.moves[key] = self.closed({s + 1 for s in states if s < len(self.reads) and self.reads[s] in (None, word)})
        return self.moves[key]

    def accepted(self, found: Words, start: int, stop: int) -> int | None:
        """Where the longest passage ends that begins with word ``start`` and meets the template, if there is one."""
        states, end = self.first, None
        for at in range(start, stop):
            states = self.move(states, found.data[found.starts[at] : found.ends[at]].tobytes())
            if not states:
                break
            if len(self.reads) in states:
                end = at + 1
        return end


def openings(found: Words, template: Template) -> np.ndarray:
    """The words where the template's first mandatory words stand."""
    hashes = words(pa.array([b" ".join(template.opening).decode()])).hashes
    at = np.flatnonzero(found.hashes[: max(0, len(found.hashes) - len(hashes) + 1)] == hashes[0])
    for k, h in enumerate(hashes[1:], 1):
        at = at[found.hashes[at + k] == h]
    return at


def find_places(texts: pa.Array, templates: list[tuple[str, bool, Template]]) -> pa.StructArray:
    """The word count of each text, and the places where a template accepts it, by position."""
    found = words(texts, AS_WORDS)
    places: list[list[tuple]] = [[] for _ in range(len(texts))]
    for label, named, template in templates:
        at = openings(found, template)
        for text, start in zip((np.searchsorted(found.first, at, side="right") - 1).tolist(), at.tolist()):
            first, stop = found.first[text], found.first[text + 1]
            end = template.accepted(found, start, stop)
            if end is not None:
                places[text].append((start - first, end - first, label, named))
    rows = [[{"label": c, "named": d, "start": int(a), "end": int(b)} for a, b, c, d in sorted(p)] for p in places]
    kind = pa.list_(pa.struct([("label", pa.string()), ("named", pa.bool_()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays([pa.array(found.counts.astype(np.int64)), pa.array(rows, kind)], ["n_words", "places"])


def read_templates() -> dict[str, str]:
    """The licence templates that come with the library, by label."""
    folder = files("panelforge.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def license_places(text: Column, names: dict[str, str] = NAMES, texts: dict[str, str] | None = None) -> Column:
    """``(n_words, places)`` of ``text``: each place has the licence's ``label``, whether it is only ``named`` there, and
    its first word and the word after its last.

    ``names`` maps wording to labels, ``texts`` labels to templates (default: those of the library); a template has
    to begin with mandatory wording. NULL and empty texts have no words and no places. A passage may meet several templates.
    """
    wanted = [(label, True, wording) for wording, label in names.items()]
    wanted += [(label, False, markup) for label, markup in (read_templates() if texts is None else texts).items()]

    @F.arrow_udf(f"struct<n_words: long, places: {PLACES}>")
    def scan(column: pa.Array) -> pa.Array:
        templates = [(label, named, Template(markup)) for label, named, markup in wanted]
        parts = [find_places(b.column("text"), templates) for b in blocks([pa.record_batch([column], ["text"])], "text")]
        return pa.concat_arrays(parts) if parts else find_places(column, templates)

    return scan(text)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in all documents: where they are named, all labels, and the share of words that is licence wording."""
    found = read_table(spark, folder, "documents").select("doc_id", license_places(F.col("text")).alias("found"))
    named = F.filter("found.places", lambda p: p["named"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    # Places come in order, so words that two places share are counted once.
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("at"))
    add = lambda done, p: F.struct(
        (done["words"] + F.greatest(F.lit(0), p["end"] - F.greatest(done["at"], p["start"]))).alias("words"),
        F.greatest(done["at"], p["end"]).alias("at"),
    )
    wording = F.aggregate("found.places", start, add)["words"]
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["start"])).cast("long").alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found.places")).alias("labels"),
        F.when(F.col("found.n_words") > 0, wording / F.col("found.n_words")).otherwise(0.0).alias("score"),
    )
