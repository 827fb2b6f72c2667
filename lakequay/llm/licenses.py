"""Detect license notices in documents with an exact set-similarity join in Spark SQL.

A text block matches a template if it contains enough of the template's distinct words. Both sets
are sorted by ascending corpus frequency. A candidate block must share a token with the template's
prefix (prefix filter), have enough tokens (length filter), and have enough tokens remaining after
the shared one (positional filter). Candidates are then verified by computing the exact overlap.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakequay.llm.documents import (
    DOC_KEY,
    join_results,
    bind,
    doc_key_columns,
    normalized_words,
    materialize,
    text,
    unique_column_name,
)

# Phrases that identify a license when their words appear consecutively, mapped to license labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, excerpt) pairs taken from the public license notices.
LICENSE_TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution License."),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    ("mit", "Under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Split blocks at blank lines or lines that end a sentence, so line-wrapped notices stay intact.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=\r?\n))"

# Templates are hand-curated and embedded in the query plan, so their total word count is capped.
MAX_TEMPLATE_WORDS = 100_000

_INDEX_SCHEMA = "token int, label string, needed int, template array<int>"


def _template_sets(
    docs: DataFrame, templates: Sequence[tuple[str, str]]
) -> list[list[str]]:
    word_sets = [
        F.array_distinct(normalized_words(F.lit(notice))) for _, notice in templates
    ]
    word_sets = docs.sparkSession.range(1).select(F.array(*word_sets)).first()[0]
    if sum(map(len, word_sets)) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have over {MAX_TEMPLATE_WORDS} words")
    return word_sets


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    block_end_pattern: str = BLOCK_END_PATTERN,
) -> DataFrame:
    """Return (doc, version, block_no, label, containment) for blocks that match a template."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    word_sets = _template_sets(docs, templates)
    vocabulary = sorted(set().union(*word_sets))
    exploded = F.posexplode(F.split(text(), block_end_pattern)).alias(
        "block_no", "block"
    )
    vocab_words = F.filter(
        normalized_words(F.col("block")), lambda word: word.isin(vocabulary)
    )
    blocks = docs.select(*doc_key_columns(), exploded).withColumn(
        "block", F.array_distinct(vocab_words)
    )
    blocks = materialize(blocks)

    frequency = dict(blocks.select(F.explode("block")).groupBy("col").count().collect())
    sorted_vocab = sorted(vocabulary, key=lambda word: frequency.get(word, 0))
    word_to_token = {word: token for token, word in enumerate(sorted_vocab, 1)}
    prefix_index = []
    for (label, _), words in zip(templates, word_sets):
        tokens = sorted(word_to_token[word] for word in words)
        min_overlap = math.ceil(round(threshold * len(tokens), 9))
        prefix_index += [
            (token, label, min_overlap, tokens)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]

    prefix_words = sorted({sorted_vocab[entry[0] - 1] for entry in prefix_index})
    vocab_array = F.lit(sorted_vocab).cast("array<string>")
    tokens = F.sort_array(
        F.transform("block", lambda word: F.array_position(vocab_array, word))
    )
    overlap = F.size(F.array_intersect("tokens", "template"))
    return (
        blocks.filter(F.exists("block", lambda word: word.isin(prefix_words)))
        .select(*DOC_KEY, "block_no", tokens.cast("array<int>").alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .join(
            F.broadcast(docs.sparkSession.createDataFrame(prefix_index, _INDEX_SCHEMA)),
            "token",
        )
        .filter(F.size("tokens") >= F.col("needed"))
        .filter(F.size("tokens") - F.col("position") >= F.col("needed"))
        .filter(overlap >= F.col("needed"))
        .groupBy(*DOC_KEY, "block_no", "label")
        .agg(F.max(overlap / F.size("template")).alias("containment"))
    )


def _find_phrase_matches(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return a struct with the word count and the (start, label) of each exact phrase match."""
    first_words = [phrase.split()[0] for phrase in phrases]
    starts = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
    )

    def match_phrases_at(start: Column) -> Column:
        matches = [
            F.when(
                F.slice(words, start + 1, len(phrase.split())) == F.lit(phrase.split()),
                F.struct(
                    start.cast("long").alias("start"), F.lit(label).alias("label")
                ),
            )
            for phrase, label in phrases.items()
        ]
        return F.array_compact(
            F.array(*matches).cast("array<struct<start:bigint,label:string>>")
        )

    matches = F.flatten(F.transform(starts, match_phrases_at))
    return F.struct(
        F.size(words).cast("long").alias("n_words"), matches.alias("places")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    block_end_pattern: str = BLOCK_END_PATTERN,
    output: str = "licenses",
) -> DataFrame:
    """Label each document with the licenses whose name or notice it contains.

    Text is ASCII-lowercased and tokenized on ASCII punctuation and whitespace. A block matches a
    (label, notice) template if it contains at least a ``threshold`` fraction of the template's
    distinct words, in any order. ``phrases`` must be lowercase and are matched word for word.

    The ``output`` struct contains ``n_words``, the phrase matches in ``places`` (start, label) with
    zero-based word offsets, the matching ``blocks`` (block_no, label, containment), the sorted
    ``labels`` from both, and a ``score``: 1 if a phrase matches, otherwise the highest containment,
    or 0 if nothing matches. Null or empty text has no labels. Results depend only on a row's text.
    Other columns are preserved, and empty input produces empty output.
    """
    block = F.struct("block_no", "label", "containment")
    grouped_matches = find_matching_blocks(
        docs, templates, threshold, block_end_pattern
    ).groupBy(*DOC_KEY)
    block_matches = materialize(
        grouped_matches.agg(F.sort_array(F.collect_list(block)).alias("found"))
    )

    phrases_col = unique_column_name(docs, "phrases")
    blocks_col = unique_column_name(docs, "blocks")
    phrase_result = bind(
        normalized_words(text()), lambda words: _find_phrase_matches(words, phrases)
    )
    phrase_matches = F.col(phrases_col)["places"]
    blocks = F.coalesce(blocks_col, F.array())
    labels = F.sort_array(F.array_union(phrase_matches["label"], blocks["label"]))
    score = F.greatest(
        (F.size(phrase_matches) > 0).cast("double"), F.array_max(blocks["containment"])
    )
    result = F.col(phrases_col).withField("blocks", blocks).withField("labels", labels)
    scanned = join_results(
        docs.withColumn(phrases_col, phrase_result), block_matches, blocks_col
    )
    return scanned.withColumn(output, result.withField("score", score)).drop(
        phrases_col, blocks_col
    )
