"""License notices found by matching texts against marked-up templates.

A template is the wording of a notice. ``[ ... ]`` marks wording that may be left out and
``{n}`` stands for one to n words of any kind, such as a name or a version. It is compiled into
an automaton over words; a text holds the notice where the automaton accepts a run of words,
that is, where all mandatory wording stands in order and exactly.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read

#: Phrases whose places are counted, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Templates in lower case without punctuation, and their labels.
TEMPLATES = {
    "licensed under [ the ] [ terms of the ] cc by nc {2}": "cc-by-nc",
    "licensed under [ the ] [ terms of the ] cc by sa {2}": "cc-by-sa",
    "licensed under a creative commons attribution {2} [ international ] license": "cc-by",
    "licensed under the [ gnu ] general public license [ as published by the free software foundation ] [ either ] version {1}": "gpl-version",
    "released under the [ terms of the ] mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version {2}": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "copyright {6} all rights reserved": "copyright",
    "[ released ] into the public domain": "public-domain",
}

#: Bytes of words: digits, letters in lower case, and all beyond ASCII; others separate words.
_SEPARATORS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_SEPARATORS).split()


class Automaton:
    """A template as states with word steps, free steps (any word) and empty steps."""

    def __init__(self, template: str):
        self.words: list[dict[bytes, int]] = [{}]
        self.free: list[int | None] = [None]
        self.empty: list[list[int]] = [[]]
        opened, state = [], 0
        for token in template.split():
            if token == "[":
                opened.append(state)
            elif token == "]":
                self.empty[opened.pop()].append(state)
            elif wild := re.fullmatch(r"\{(\d+)\}", token):
                ends = []
                for _ in range(int(wild[1])):
                    self.free[state] = state = self._state()
                    ends.append(state)
                for end in ends[:-1]:
                    self.empty[end].append(state)
            else:
                self.words[state][token.encode()] = new = self._state()
                state = new
        self.accepting = state
        #: No accepted run of words is longer.
        self.longest = len(self.words)
        #: Longest mandatory wording, by which the places worth a try are found.
        plain = re.sub(r"\[[^]]*\]|\{\d+\}", "|", template)
        self.anchor = max((" ".join(p.split()) for p in plain.split("|")), key=len).encode()

    def _state(self) -> int:
        self.words.append({})
        self.free.append(None)
        self.empty.append([])
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for nxt in self.empty[todo.pop()]:
                if nxt not in states:
                    states.add(nxt)
                    todo.append(nxt)
        return states

    def accepts_at(self, words: list[bytes], start: int) -> bool:
        """Whether a run of words from ``start`` on is the template's wording."""
        states = self._closed({0})
        for word in words[start:start + self.longest]:
            if self.accepting in states or not states:
                break
            step = {self.words[s][word] for s in states if word in self.words[s]}
            states = self._closed(step | {self.free[s] for s in states if self.free[s] is not None})
        return self.accepting in states


def places(phrase: bytes, joined: bytes) -> list[int]:
    """The words at which ``phrase`` stands in words joined, led and followed by single spaces."""
    found, at, counted, word = [], joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = joined.find(b" " + phrase + b" ", at + 1)
    return found


def scan(text: bytes | None, phrases: dict[bytes, str], automata: list[tuple[Automaton, str]]) -> tuple:
    """Word count, places of phrases, first and last of them, phrase labels, all labels, and score of a text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    found, labels = [], set()
    for phrase, label in phrases.items():
        if at := places(phrase, joined):
            found += at
            labels.add(label)
    accepted = set()
    for automaton, label in automata:
        if label not in accepted and any(
                automaton.accepts_at(words, start)
                for at in places(automaton.anchor, joined) for start in range(max(0, at - automaton.longest), at + 1)):
            accepted.add(label)
    return (len(words), len(found), min(found, default=None), max(found, default=None), ",".join(sorted(labels)),
            ",".join(sorted(labels | accepted)), 1.0 if accepted else 0.5 if found else 0.0)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """What license wording each row of ``documents`` (doc_id, text) holds.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``: the number
    of words, of places where a phrase stands, the first and last such place (null if none), the
    phrases' labels, these with the templates' labels, and a score of 1 for an accepted
    template, 0.5 for phrases alone and 0 for neither. Null and empty texts have no words.
    """
    coded = {p.encode(): label for p, label in phrases.items()}
    automata = [(Automaton(t), label) for t, label in templates.items()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scanned(batches):
        for batch in batches:
            columns = list(zip(*(scan(t, coded, automata) for t in batch.column("text").to_pylist()))) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License wording in the stored documents."""
    return scan_licenses(read(spark, folder, "documents"))
