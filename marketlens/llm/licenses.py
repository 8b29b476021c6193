"""Find licence notices in documents by diagonal voting.

All pairs of adjacent words of every text are joined with those of the notice
templates.  A match at word ``i`` of the text and word ``j`` of a template
votes for the notice beginning at ``i - j``, its diagonal.  A word added or
left out moves the rest of a notice to a neighbouring diagonal, so neighbours
are merged before votes are counted.  The merged notice may begin on one
diagonal and end on another; the closest such span is compared with the
template.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import documents_of

# Everything in ASCII but letters and digits separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count only word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices that may be slightly changed, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}

# Diagonals at most so far apart belong to one notice.
NEIGHBOURS = 2


def words_of(text: Column) -> Column:
    """Lower-case words; letters beyond ASCII are kept."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def template_pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for template, label in templates.items():
            words = template.split()
            rows += [(template, label, exact, len(words), at, *words[at:at + 2]) for at in range(len(words) - 1)]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, size int, at int, "
                                        "word string, next string")
    return table.withColumn("pair", F.xxhash64("word", "next")).drop("word", "next")


def closest_span(words: Column, template: Column, size: Column) -> Column:
    """The highest similarity to a template of ``size`` words among the spans of ``words`` of about that length."""
    def similar(start: int, longer: int) -> Column:
        span = F.array_join(F.slice(words, start + 1, F.greatest(size + longer, F.lit(1))), " ")
        return 1 - F.levenshtein(span, template) / F.greatest(F.length(span), F.length(template))

    return F.greatest(*[similar(start, longer) for start in range(2 * NEIGHBOURS + 1) for longer in range(-NEIGHBOURS, NEIGHBOURS + 1)])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  least_similar: float = 0.8) -> DataFrame:
    """Licence phrases and notices per document.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and
    ``last_word`` are the first and last word at which one begins (NULL without
    any) and ``base_labels`` their labels.  ``labels`` adds those of
    ``notices`` whose text is at least ``least_similar`` to the template (one
    minus the edit distance over the length); ``score`` is the highest
    similarity found, 1 for a phrase and 0 for nothing.  Labels are distinct,
    sorted and joined by commas.  A NULL or empty text has no words.
    Templates have two words or more.  Every row gets a row, also where ids are
    repeated or missing.
    """
    words = documents_of(docs).select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    each = words.select("doc_id", "row", "words", F.posexplode_outer("words").alias("at_word", "word"))
    pairs = each.withColumn("pair", F.xxhash64("word", F.get("words", F.col("at_word") + 1)))
    margin = F.when(F.col("exact"), 0).otherwise(NEIGHBOURS)
    around = F.slice("words", F.greatest(F.col("start") - margin, F.lit(0)) + 1, F.col("size") + 2 * margin)
    votes = (pairs.join(F.broadcast(template_pairs(docs.sparkSession, phrases, notices)), "pair", "left")
             .where(F.col("template").isNotNull() | F.coalesce(F.col("at_word") == 0, F.lit(True)))
             .withColumn("start", F.greatest(F.col("at_word") - F.col("at"), F.lit(0)))
             .select("doc_id", "row", "template", "label", "exact", "size", "start", F.size("words").alias("n_words"),
                     F.when(F.col("template").isNotNull(), around).alias("passage"), (1 / (F.col("size") - 1)).alias("vote")))
    # All that follows is grouped within documents.
    notice = ("doc_id", "row", "template", "label", "exact", "size")
    by_diagonal = (votes.repartition("row").groupBy(*notice, "start")
                   .agg(F.max("n_words").alias("n_words"), F.first("passage").alias("passage"), F.sum("vote").alias("votes")))
    along = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("start") - F.lag("start").over(along) > F.when(F.col("exact"), 0).otherwise(NEIGHBOURS)
    strongest = F.max(F.struct("votes", -F.col("start"), "passage"))
    notices_found = (by_diagonal.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
                     .withColumn("notice", F.sum("apart").over(along))
                     .groupBy(*notice, "notice")
                     .agg(F.max("n_words").alias("n_words"), F.min("start").alias("start"),
                          F.sum("votes").alias("votes"), strongest.alias("strongest"))
                     .withColumn("similar", F.when(F.col("exact"), (F.array_join("strongest.passage", " ") == F.col("template")).cast("double"))
                                 .when(F.col("votes") >= 0.5, closest_span(F.col("strongest.passage"), F.col("template"), F.col("size")))))
    # Templates alike but for a version point at the same place: only the closest one counts there, by text and shared pairs.
    here = Window.partitionBy("row", "exact").orderBy("start").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    notices_found = notices_found.withColumn("fit", F.col("similar") * F.least("votes", F.lit(1.0)))
    notices_found = notices_found.withColumn("closest", F.col("fit") == F.max("fit").over(here))
    phrase = F.col("exact") & (F.col("similar") == 1)
    found = phrase | (~F.col("exact") & F.col("closest") & (F.col("votes") >= 0.5) & (F.col("similar") >= least_similar))
    labels = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    return (notices_found.groupBy("row", "doc_id")
            .agg(F.max("n_words").cast("long").alias("n_words"), F.count_if(phrase).alias("n_base"),
                 F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
                 labels(phrase).alias("base_labels"), labels(found).alias("labels"),
                 F.coalesce(F.max(F.when(found, F.col("similar"))), F.lit(0.0)).alias("score")).drop("row"))
