"""License scans: set phrases, and an exact set-similarity join of text blocks with license notices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongbox.llm.common import written
from strongbox.llm.spans import matches

#: A word holds ASCII letters and digits and any character beyond ASCII; the rest separates words.
WORD = r"A-Za-z0-9\x{80}-\x{10FFFF}"
#: Listed one by one, which the pattern engine matches fastest.
GAP = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"

#: Phrases that name a license wherever they stand, with its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices by which works state their license, in lower case without punctuation.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
)
#: For each notice, the words that a passage must hold to be this one, and those that make it another.
TELLING = (
    ("mit", ""),
    ("permission granted", ""),
    ("apache 2", ""),
    ("compliance", ""),
    ("cc nc", "sa nd"),
    ("commons noncommercial", "sharealike noderivatives"),
    ("commons attribution", "noncommercial sharealike noderivatives"),
    ("commons sharealike", "noncommercial"),
    ("gnu general 3", "lesser affero"),
    ("gnu general", "lesser affero"),
    ("mozilla", ""),
    ("redistribution permitted", ""),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP, -1), "")


def similar_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", notices=NOTICES, telling=TELLING, threshold: float = 0.8) -> DataFrame:
    """Passages that hold at least ``threshold`` of a notice's words: ``key``, ``label`` and ``containment``.

    A passage is half as long again as the notice and may go over line ends.
    Texts are cut into overlapping blocks, so that every passage lies whole in
    one; a passage in two blocks may be given twice. The words of each notice
    are ordered by the number of blocks that hold them, the rarest first. A
    block that reaches the threshold must hold one of the first few, so blocks
    are joined with the notices on those words only, each pair once. Passages
    are compared only where the whole block holds enough words. The notices are
    a fixed list, so their side of the join is small. As notices of different
    licenses share most of their words, a passage counts only if it holds the
    words that are the notice's own and none that belong to another.
    """
    spark = docs.sparkSession
    sets = [(label, sorted(set(words.split())), math.ceil(1.5 * len(words.split()))) for label, words in notices]
    own = [(needed.split(), others.split()) for needed, others in telling]
    known = sorted({w for _, words, _ in sets for w in words} | {w for _, others in own for w in others})
    step = max(span for _, _, span in sets)
    words = docs.where(F.col(text).isNotNull()).select(F.col(key), _words(F.lower(text)).alias("all"))
    words = words.select(key, F.transform("all", lambda w: F.when(w.isin(known), w)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - step, F.lit(1)), F.lit(step))
    blocks = words.select(key, F.explode(F.transform(starts, lambda at: F.slice("all", at, 2 * step))).alias("block"))
    shortest = min(math.ceil(threshold * len(words)) for _, words, _ in sets)
    distinct = F.array_compact(F.array_distinct("block"))
    blocks = written(blocks.where(F.size(distinct) >= shortest), "license-blocks").withColumn("words", distinct)
    often = {r["word"]: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}

    prefixes = []
    for (label, words, span), (needed, others) in zip(sets, own):
        need = math.ceil(threshold * len(words))
        ordered = sorted(words, key=lambda w: (often.get(w, 0), w))
        prefixes += [(label, ordered, need, span, needed, others, w) for w in ordered[: len(words) - need + 1]]
    prefix = spark.createDataFrame(prefixes, "label string, template array<string>, need int, span int, needed array<string>, others array<string>, word string")
    filters = F.array(*map(F.lit, sorted({p[-1] for p in prefixes})))
    probes = blocks.select(key, "block", "words", F.explode(F.array_intersect("words", filters)).alias("word"))
    common = F.array_intersect("template", "words")
    candidates = probes.join(F.broadcast(prefix), "word").where((F.size(common) >= F.col("need")) & (F.get(common, F.lit(0)) == F.col("word")))
    passages = F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("span") + 1, F.lit(1)))

    def shared(passage: Column) -> Column:
        own_words = (F.size(F.array_except("needed", passage)) == 0) & (F.size(F.array_intersect("others", passage)) == 0)
        return F.when(own_words, F.size(F.array_intersect("template", passage))).otherwise(0)

    held = F.array_max(F.transform(passages, lambda at: shared(F.slice("block", at, F.col("span")))))
    found = candidates.select(key, "label", "need", F.size("template").alias("size"), held.alias("held"))
    return found.where(F.col("held") >= F.col("need")).select(key, "label", (F.col("held") / F.col("size")).alias("containment"))


def license_labels(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of every document.

    ``n_words`` counts words and ``n_base`` the places where a phrase's words
    stand consecutively in any case; ``first_word`` and ``last_word`` are the
    smallest and largest start of such a place, in words from 0, or NULL.
    ``base_labels`` are the phrases' labels, ``labels`` also those of similar
    notices, both distinct and sorted. ``score`` is 1 with a phrase, else the
    largest share of a notice's words found in one passage, or 0. NULL and empty
    texts have no words. Every row has labels of its own, also where keys repeat or are NULL.
    """
    phrase = "|".join(p.replace(" ", GAP) for p in PHRASES)
    pattern = rf"(?<![{WORD}])(?i:{phrase})(?![{WORD}])"
    body = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = body.select(
        key,
        F.size(_words(F.col("text"))).cast("bigint").alias("n_words"),
        F.transform(
            matches(F.col("text"), pattern),
            lambda s: F.struct(s["start"], F.regexp_replace(F.lower(s["value"]), GAP, " ").alias("phrase")),
        ).alias("places"),
        F.col("text"),
    )

    def words_before(at: Column) -> Column:
        return F.size(_words(F.substring("text", F.lit(1), at.cast("int")))).cast("bigint")

    names = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    some = F.size("places") > 0
    base = found.select(
        F.struct(F.col(key).alias("key"), F.xxhash64("text").alias("text")).alias("__row"),
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.when(some, words_before(F.get("places", F.lit(0))["start"])).alias("first_word"),
        F.when(some, words_before(F.element_at(F.when(some, F.col("places")), -1)["start"])).alias("last_word"),
        F.array_distinct(F.transform("places", lambda s: F.element_at(names, s["phrase"]))).alias("base"),
    )
    # Notices come back to their rows by key and text, so rows that share both also share their labels.
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    similar = similar_blocks(docs.select(row.alias("__row"), text), "__row", text).groupBy("__row").agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(similar, "__row", "left").select(
        F.col("__row.key").alias(key), "n_words", "n_base", "first_word", "last_word",
        F.array_sort("base").alias("base_labels"),
        F.array_sort(F.array_union("base", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
