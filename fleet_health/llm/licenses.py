"""License scan: a positional index of the rarest words of known license notices.

How many documents hold each word of the notices tells which of them are
rare.  Each notice is indexed by its rarest words and their places.  A text
that repeats a notice has those words at the same distance from one another,
so every hit votes for the place where the notice would begin; where enough
of the words agree, and the notice's key phrase stands in the text too, the
text has that license.  Short names of licenses are indexed by all of their
words, which must all agree.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.texts import ascii_lower, load_documents

#: Names of licenses that count wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as (label, words, key phrase that must be present).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
               " with the license", "apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser"
             " general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation",
     "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
            " granted", "with or without fee is hereby granted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("reserved", "all rights reserved", "all rights reserved"),
]

#: All that the index holds: the notices, then the names, which are their own key phrases.
ENTRIES = NOTICES + [(label, phrase, phrase) for phrase, label in PHRASES.items()]

#: Words by which a notice is indexed, and the share of them that must agree on its place.
INDEXED_WORDS, AGREEING = 6, 0.75


def normal_text(text: Column) -> Column:
    """Lower-case words with single spaces between and around them; null counts as empty.

    A word is a run of ASCII letters and digits and of any characters beyond ASCII.
    """
    words = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _words(normal: Column) -> Column:
    return F.array_remove(F.split(F.trim(normal), " "), "")


def _key_phrases(normal: Column) -> Column:
    """Numbers of the entries whose key phrase stands in the text."""
    return F.array_compact(
        F.array(*(F.when(F.contains(normal, F.lit(f" {phrase} ")), F.lit(n)) for n, (_, _, phrase) in enumerate(ENTRIES)))
    )


def index_notices(normal: DataFrame) -> DataFrame:
    """The positional index (word, entry, place, bit, indexed) of all notices and names.

    ``normal`` has the column ``words``.  A notice is indexed by the
    ``INDEXED_WORDS`` of its words that the fewest of these texts hold, a name
    by all of its words; ``indexed`` is how many those are.  Notice words that
    no text holds could never agree and are left out.
    """
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    held = normal.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    texts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row for each notice word
    rows = []
    for entry, (_, text, _) in enumerate(ENTRIES):
        words = text.split()
        if entry < len(NOTICES):
            rarest = sorted((texts[w], at, w) for at, w in enumerate(words) if w in texts and words.index(w) == at)
            indexed = [(at, w) for _, at, w in rarest[:INDEXED_WORDS]]
        else:
            indexed = list(enumerate(words))
        rows += [(w, entry, at, 1 << bit, len(indexed)) for bit, (at, w) in enumerate(indexed)]
    return normal.sparkSession.createDataFrame(rows, "word string, entry int, place int, bit long, indexed int")


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License findings of each row's whole text, one row for each input row.

    Returns the key, ``n_words``; ``n_base``, ``first_word``, ``last_word``
    and ``base_labels`` for the names in ``PHRASES``; ``labels``, which adds
    the notices; and ``score``: 1 where a name stands, else the largest share
    of a notice's indexed words that agree.  Names and notices are both found
    through the index; a name counts where all of its words agree.  Null and
    empty texts have no words and no labels.  Rows that repeat a key are told
    apart by their text.
    """
    rows = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), normal_text(F.col(text)).alias("normal"))
    words = _words(F.col("normal"))
    index = index_notices(rows.select(words.alias("words")))
    # A text without any key phrase can have no license, so its words are not looked up.
    phrased = rows.withColumn("phrased", _key_phrases(F.col("normal")))
    phrased = phrased.withColumn("words", F.when(F.size("phrased") > 0, words))
    hits = (
        # Unlike posexplode, the outer form adds no filter that would compute all key phrases once more.
        phrased.select("key", "hash", "phrased", F.posexplode_outer("words").alias("at", "word"))
        .join(F.broadcast(index), "word")
        .filter(F.array_contains("phrased", F.col("entry")))
    )
    votes = hits.groupBy("key", "hash", "entry", (F.col("at") - F.col("place")).alias("begin")).agg(
        (F.bit_count(F.bit_or("bit")) / F.max("indexed")).alias("share")
    )
    is_name = F.col("entry") >= len(NOTICES)
    name_at = F.when(is_name, F.col("begin"))
    label = F.element_at(F.array(*(F.lit(l) for l, _, _ in ENTRIES)), F.col("entry") + 1)
    found = votes.filter(F.col("share") >= F.when(is_name, 1.0).otherwise(AGREEING)).groupBy("key", "hash").agg(
        F.count(name_at).alias("n_base"),
        F.min(name_at).cast("long").alias("first_word"),
        F.max(name_at).cast("long").alias("last_word"),
        F.collect_set(F.when(is_name, label)).alias("named"),
        F.collect_set(label).alias("labels"),
        F.max("share").alias("score"),
    )
    sizes = rows.select("key", "hash", F.size(words).cast("long").alias("n_words"))

    def listed(labels: str) -> Column:
        return F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))

    return sizes.join(found, sizes.key.eqNullSafe(found.key) & (sizes.hash == found.hash), "left").select(
        sizes.key.alias(key),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        listed("named").alias("base_labels"),
        listed("labels").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License findings of every document."""
    return scan_licenses(load_documents(spark, folder))
