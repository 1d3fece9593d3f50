"""Licence scans: lines and whole texts compared with licence statements.

Both sides are reduced to sets of word pairs and compared by the Dice
coefficient, twice the shared pairs over all pairs. It can only reach the
threshold for sets of similar size, so statements of another size are ruled
out before any comparison, and the rest meet over shared word pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import stored

MIN_DICE = 0.8

#: Licence and statement, as found in texts that are offered under it.
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def statements(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STATEMENTS, "licence string, statement string")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words; none for a single word."""
    return F.when(F.size(words) < 2, F.array().cast("array<string>")).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.concat(F.get(words, i), F.lit(" "), F.get(words, i + 1)))))


def licence_scan(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text",
                 min_dice: float = MIN_DICE) -> DataFrame:
    """Licence statements in the texts: ``id``, ``line_no``, ``licence`` and ``dice``.

    ``templates`` has the columns ``licence`` and ``statement``. Each line, and
    each text of several lines as a whole (``line_no`` -1), is given the
    licence it resembles most, if it reaches ``min_dice``; of equals, the first
    by name. Null and empty texts hold none. Rows that repeat an id are
    scanned one by one. Other columns are ignored.
    """
    known = stored(templates.select("licence", F.monotonically_increasing_id().alias("template"),
                                    _pairs(_words(F.lower("statement"))).alias("pairs"))
                   .select("licence", "template", F.size("pairs").alias("size"), F.explode("pairs").alias("pair")), "licences")
    least, most = known.agg(F.min("size"), F.max("size")).first()
    if not most:
        least = most = 0
    ratio = min_dice / (2 - min_dice)
    lines = F.transform(F.split(F.lower(F.col(text)), "\n"), lambda line, k: F.struct(k.alias("line_no"), _words(line).alias("words")))
    whole = F.struct(F.lit(-1).alias("line_no"), F.flatten(F.col("lines.words")).alias("words"))
    units = F.when(F.size("lines") > 1, F.concat("lines", F.array(whole))).otherwise(F.col("lines"))
    # a text of n words has n - 1 pairs at most; repeated ones count once
    fitting = F.filter(units, lambda u: F.size(u["words"]) > least * ratio)
    scanned = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), lines.alias("lines"))
               .select("row", "id", F.explode(fitting).alias("u"))
               .select("row", "id", "u.line_no", _pairs(F.col("u.words")).alias("pairs"))
               .where(F.size("pairs").between(least * ratio, most / ratio))
               .select("row", "id", "line_no", F.size("pairs").alias("n"), F.explode("pairs").alias("pair")))
    shared = (scanned.join(known, "pair").where(F.col("n").between(F.col("size") * ratio, F.col("size") / ratio))
              .groupBy("row", "id", "line_no", "n", "licence", "template", "size").agg(F.count(F.lit(1)).alias("shared")))
    dice = 2 * F.col("shared") / (F.col("n") + F.col("size"))
    return (shared.withColumn("dice", dice).where(F.col("dice") >= min_dice).groupBy("row", "id", "line_no")
            .agg(F.min(F.struct((-F.col("dice")).alias("less"), "licence")).alias("best"))
            .select("id", "line_no", "best.licence", (-F.col("best.less")).alias("dice")))
