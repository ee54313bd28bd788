"""Finding licences by their sentences.

Sentences of a text are normalised (lower case, words and digits only) and
looked up among known licence sentences. The identifiers found, in text
order, are matched against rules: each rule is an ordered run of identifiers that
makes one licence. A licence text with one sentence missing therefore isn't taken for
the whole, and a notice line is told from a mention of the licence's name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

# GNU licences: their names, and the versions as notices give them.
GNU = (
    ("GPL-2.0", "general", "2"),
    ("GPL-3.0", "general", "3"),
    ("LGPL-2.0", "library general", "2"),
    ("LGPL-2.1", "lesser general", "2 1"),
    ("LGPL-3.0", "lesser general", "3"),
    ("AGPL-3.0", "affero general", "3"),
)
# What follows "under the terms of the GNU ... public license", by what it allows.
GNU_TERMS = (
    ("or-later", "as published by the free software foundation either version {} of the license or at your option any later version"),
    ("or-later", "as published by the free software foundation either version {} or at your option any later version"),
    ("only", "as published by the free software foundation version {}"),
    ("only", "as published by the free software foundation version {} of the license"),
    ("only", "version {} as published by the free software foundation"),
    ("only", "version {} only as published by the free software foundation"),
)
GNU_NOTICES = {
    f"{licence}-{allowed}-{i}": f"you can redistribute it and or modify it under the terms of the gnu {name} public license {terms.format(version)}"
    for licence, name, version in GNU
    for i, (allowed, terms) in enumerate(GNU_TERMS)
}
CREATIVE_COMMONS = {
    "by-nd": "attribution noderivatives",
    "by-sa": "attribution sharealike",
    "by-nc": "attribution noncommercial",
    "by-nc-sa": "attribution noncommercial sharealike",
    "by-nc-nd": "attribution noncommercial noderivatives",
}

# Known sentences in normalised form, by identifier. A "*" stands for a name of any length.
SENTENCES = {
    "released-mit": "released under the mit license",
    "licensed-mit": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software"
    ),
    "licensed-apache-2": "licensed under the apache license version 2 0",
    "licensed-apache-2-long": "licensed under the apache license version 2 0 the license",
    "apache-2-compliance": "you may not use this file except in compliance with the license",
    "gpl-3-work": "this work is licensed under the gnu general public license version 3",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-4-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-advertising": (
        "all advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    "bsd-names": (
        "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission"
    ),
    "bsd-disclaimer": (
        "this software is provided by * as is and any express or implied warranties including but not limited to the implied "
        "warranties of merchantability and fitness for a particular purpose are disclaimed"
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-and": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "unlicense-grant": (
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a "
        "compiled binary for any purpose commercial or non commercial and by any means"
    ),
    "cc0-waived": "to the extent possible under law * has waived all copyright and related or neighboring rights to *",
    "cc0-dedicated": (
        "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide"
    ),
    "cc0-licensed": "licensed under cc0 1 0",
    **GNU_NOTICES,
    **{f"cc-{k}-4": f"licensed under cc {k.replace('-', ' ')} 4 0" for k in CREATIVE_COMMONS},
    **{
        f"cc-{k}-4-long": f"this work is licensed under a creative commons {name} 4 0 international license"
        for k, name in CREATIVE_COMMONS.items()
    },
}

# Ordered rules: the licence that each run of identifiers makes.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("released-mit",)),
    ("MIT", ("licensed-mit",)),
    ("Apache-2.0", ("licensed-apache-2-long", "apache-2-compliance")),
    ("Apache-2.0", ("licensed-apache-2",)),
    ("GPL-3.0", ("gpl-3-work",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-long",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-disclaimer")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "bsd-disclaimer")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("MPL-2.0", ("mpl-2",)),
    ("Unlicense", ("unlicense", "unlicense-grant")),
    ("CC0-1.0", ("cc0-waived",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("CC0-1.0", ("cc0-licensed",)),
    *((notice.rpartition("-")[0], (notice,)) for notice in GNU_NOTICES),
    *((f"CC-{k.upper()}-4.0", (f"cc-{k}-4{form}",)) for k in CREATIVE_COMMONS for form in ("", "-long")),
)

# Lines that name a licence by its SPDX identifier, and the licence.
SPDX_LINES = {f"spdx-{name.lower()}": name for name, _ in RULES}
SENTENCES |= {line: f"spdx license identifier {re.sub('[-.]', ' ', name.lower())}" for line, name in SPDX_LINES.items()}
RULES += tuple((name, (line,)) for line, name in SPDX_LINES.items())

# Every known sentence has one of these, so texts without them need no closer look.
MARKS = ("licensed", "license", "permission", "copyright", "unencumbered", "distribut", "warranties", "advertising")
# "Licensed under" and "released under" may follow "this project is", "the code is" and the like.
OPENING = "(?:(?:this|the) [^ |]+ is )?"


def _normal(text: Column) -> Column:
    """A text's words in lower case, with one space between them, or one "|" where a sentence may end.

    That is at a full stop, colon, semicolon, exclamation or question mark before white space, at an
    empty line, before a line that starts with a capital letter, and around an SPDX line. Comment signs
    count as white space."""
    text = F.regexp_replace(text, r"(?i)(spdx-license-identifier:[^\n]*)", "\n\n$1\n\n")
    plain = F.regexp_replace(text, r"[^\p{L}\p{N}\n.:;!?]+", " ")
    ended = F.regexp_replace(plain, r"[.:;!?](?=\s|$)|\n ?\n|\n ?(?=\p{Lu})", "|")
    return F.regexp_replace(F.regexp_replace(F.lower(ended), r"[^\p{L}\p{N}|]+", " "), r" ?\|[ |]*", "|")


def _pattern(sentence: str) -> str:
    """A known sentence as a regular expression over normalised text."""
    opening = OPENING if sentence.startswith(("licensed under", "released under")) else ""
    return opening + "[ |]".join(".+?" if word == "*" else word for word in sentence.split())


def licence_sentences(text: Column, known: dict[str, str]) -> Column:
    """Identifiers of the known sentences in a text, in order.

    A known sentence begins and ends where sentences may end. Inside it such places don't count,
    so that it is found however its lines are broken and its clauses joined."""
    patterns = {name: _pattern(sentence) for name, sentence in known.items()}
    any_known = rf"(?<![^|])(?:{'|'.join(sorted(patterns.values(), key=len))})(?![^|])"
    found = F.regexp_extract_all(F.btrim(_normal(text)), F.lit(any_known), F.lit(0))
    identifier = lambda s: F.coalesce(*(F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in patterns.items()))
    return F.transform(found, identifier)


def scan_licences(
    documents: DataFrame, known: dict[str, str] = SENTENCES, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES
) -> DataFrame:
    """``documents`` with licence_sentences (identifiers in text order) and
    licences (names of all rules matched, in rule order, each once).

    Texts without a licence, null and empty texts have empty lists. Columns of these
    names are replaced. Every row is judged on its own: nothing is
    shuffled, and repeated rows get equal results."""
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = F.array().cast("array<string>")
    sentences = F.when(text.rlike(f"(?i){'|'.join(MARKS)}"), licence_sentences(text, known)).otherwise(nothing)
    run = F.concat(F.lit(" "), F.array_join("licence_sentences", " "), F.lit(" "))
    matched = F.array(*(F.when(F.contains(run, F.lit(f" {' '.join(parts)} ")), F.lit(name)) for name, parts in rules))
    return documents.withColumn("licence_sentences", sentences).withColumn(
        "licences", F.array_distinct(F.array_compact(matched))
    )


def scan_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
