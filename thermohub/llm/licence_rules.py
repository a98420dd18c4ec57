"""Licence recognition by sentences and ordered rules.

A text is cut into sentences, each sentence is normalised and looked up among the known sentences
of licences, and the sequence of identifiers found is matched against the rules below in order.
Everything is a projection of the row: no shuffle and no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.llm.storage import table

#: Known sentences of licence texts, normalised: lower case, words only. A colon or semicolon ends a sentence too.
SENTENCES = {
    "apache-grant": "licensed under the apache license version 2 0",
    "apache-grant-full": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-title": "mit license",
    "mit-title-the": "the mit license",
    "mit-release": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl3-later": "either version 3 of the license or at your option any later version",
    "gpl2-later": "either version 2 of the license or at your option any later version",
    "gpl3-terms-later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-terms-later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-implied": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl-grant": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-nc-nd": "licensed under cc by nc nd 4 0",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
    "reserved": "all rights reserved",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl21-later": "either version 2 1 of the license or at your option any later version",
    "lgpl3-terms-later": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl3-terms-later": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Creative Commons licences, by what follows "Creative Commons" in their names.
CREATIVE_COMMONS = {
    "CC-BY-4.0": "attribution",
    "CC-BY-SA-4.0": "attribution sharealike",
    "CC-BY-NC-4.0": "attribution noncommercial",
    "CC-BY-ND-4.0": "attribution noderivatives",
    "CC-BY-NC-SA-4.0": "attribution noncommercial sharealike",
    "CC-BY-NC-ND-4.0": "attribution noncommercial noderivatives",
}
CREATIVE_COMMONS_LEADS = ["", "licensed under a ", "licensed under the ", "this work is licensed under a ", "this work is licensed under the "]
#: Licences that an SPDX line may name.
SPDX = [
    "Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
    "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only",
    "AGPL-3.0-or-later", "CC0-1.0", "Unlicense", *CREATIVE_COMMONS,
]
for _name, _words in CREATIVE_COMMONS.items():
    for _number, _lead in enumerate(CREATIVE_COMMONS_LEADS):
        SENTENCES[f"{_name}-{_number}"] = f"{_lead}creative commons {_words} 4 0 international license"
for _name in SPDX:
    SENTENCES[f"spdx-{_name}"] = "spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", _name.lower())

#: Licences and the sentences that make them up, in order. Earlier rules take their sentences first.
RULES = [
    ("Apache-2.0", ["apache-grant-full", "apache-comply", "apache-as-is"]),
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-or-later", ["gpl3-terms-later", "gpl-warranty", "gpl-implied"]),
    ("GPL-3.0-or-later", ["gpl-terms", "gpl3-later", "gpl-warranty", "gpl-implied"]),
    ("GPL-2.0-or-later", ["gpl2-terms-later", "gpl-warranty", "gpl-implied"]),
    ("GPL-2.0-or-later", ["gpl-terms", "gpl2-later", "gpl-warranty", "gpl-implied"]),
    ("Apache-2.0", ["apache-grant-full"]),
    ("Apache-2.0", ["apache-grant"]),
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-title-the"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-3.0-or-later", ["gpl3-terms-later"]),
    ("GPL-3.0-or-later", ["gpl-terms", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-terms-later"]),
    ("GPL-2.0-or-later", ["gpl-terms", "gpl2-later"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd"]),
    ("CC0-1.0", ["cc0"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "lgpl21-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-terms-later"]),
    ("AGPL-3.0-or-later", ["agpl3-terms-later"]),
    ("Unlicense", ["unlicense"]),
    *[(name, [f"{name}-{number}"]) for name in CREATIVE_COMMONS for number in range(len(CREATIVE_COMMONS_LEADS))],
    *[(name, [f"spdx-{name}"]) for name in SPDX],
    ("Proprietary", ["reserved"]),
]
#: Stands in many open licences too, so it counts only where no other licence is found.
LAST_RESORT = "Proprietary"

#: Each known sentence holds one of these words, so other texts need no sentence work.
CUES = r"(?i)licen[cs]e|permi(?:ssion|tted)|redistribut|copyright|warranty|reserved|unencumbered"
#: The full stop of "v. 2.0" ends no sentence, and neither does the colon of an SPDX line.
SENTENCE_END = r"(?<=[.!?:;])(?<!\b[vV]\.)(?<!-Identifier:)[\"')\]]*\s+|\n\s*\n"


def normalised_sentence(sentence: Column) -> Column:
    """Lower case, with everything but letters and digits as single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence may run over several lines, as in a wrapped licence header, or stand on a line of
    its own below text without a full stop; so a sentence of several lines counts as a whole first
    and then line by line.
    """
    known = F.create_map(*[F.lit(x) for name, words in SENTENCES.items() for x in (words, name)])
    joined = F.regexp_replace(text, r"(?m)^[ \t]*(?://+|#+|\*+|--+)[ \t]*|\r", "")
    spans = F.flatten(
        F.transform(
            F.split(joined, SENTENCE_END),
            lambda s: F.when(s.contains("\n"), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s)),
        )
    )
    ids = F.transform(F.filter(spans, lambda s: s.rlike(CUES)), lambda s: known[normalised_sentence(s)])
    return F.filter(ids, lambda name: name.isNotNull())


def matched_rules(ids: Column) -> Column:
    """Licences whose sentences follow one another in the identifiers, each once, in rule order.

    Sentences that no rule knows do not interrupt a sequence. A sentence counts for one rule only.
    """
    rules = F.array(
        *[
            F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{x}>" for x in parts)).alias("parts"))
            for name, parts in RULES
        ]
    )
    sequence = F.concat_ws("", F.transform(ids, lambda name: F.concat(F.lit("<"), name, F.lit(">"))))
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))

    def take(state: Column, rule: Column) -> Column:
        held = state["rest"].contains(rule["parts"])
        return F.struct(
            F.replace(state["rest"], rule["parts"], F.lit("|")).alias("rest"),
            F.when(held, F.array_union(state["found"], F.array(rule["licence"]))).otherwise(state["found"]).alias("found"),
        )

    others = lambda found: F.when(F.size(found) > 1, F.array_remove(found, LAST_RESORT)).otherwise(found)
    return F.aggregate(rules, start, take, lambda state: others(state["found"]))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` and ``licences`` to each document, both empty where nothing is known.

    Null and empty texts have none. Columns that already have these names are replaced.
    """
    none = F.array().cast("array<string>")
    whole = F.col(text)
    return (
        docs.withColumn("sentence_ids", F.when(whole.rlike(CUES), sentence_ids(whole)).otherwise(none))
        .withColumn("licences", F.when(F.size("sentence_ids") > 0, matched_rules(F.col("sentence_ids"))).otherwise(none))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence sentences and licences of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")
