"""Each operator against a direct computation over small made-up texts, with
null, empty, repeated and long ones among them."""

import hashlib
import math
import os
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import substring
from orderlake.llm.embeddings import similar_vectors
from orderlake.llm.licences import MARKS, RULES, SENTENCES, scan_licences
from orderlake.llm.mixing import mix
from orderlake.llm.ngram_filter import CountFilter, level_filter, quantised
from orderlake.llm.packing import pack_documents, plan_rows
from orderlake.llm.quality import choose_cutoffs, judge, with_measures
from orderlake.llm.scoring import score_documents
from orderlake.llm.sharding import shard_documents
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.substring import remove_repeated_passages
from orderlake.llm.suffix_automaton import SuffixAutomaton
from orderlake.llm.text import word_codes
from orderlake.llm.token_rows import best_fit_decreasing, token_rows

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(text):
    return (text or "").encode().split()


def made_up_texts():
    random = np.random.default_rng(5)
    word = lambda: "w" + str(int(random.zipf(1.3)) % 4000)
    texts = [" ".join(word() for _ in range(int(n))) for n in random.integers(1, 400, 60)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [None, "", " \n\t ", "one", "ONE", texts[3], texts[3], texts[4] + " tail", "a b c " * 60]
    texts += [f"{texts[7]} {passage} {texts[8]}", passage + " x", "é ü \x1c z\x0by", texts[5].replace(" ", "\n")]
    return [*texts, " ".join(word() for _ in range(9000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """A column named like one that operators add is there on purpose."""
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c"][i % 4], "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def groups(items, linked):
    """Smallest item reachable from each over links."""
    root = {i: i for i in items}
    for _ in items:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_repeated_passages(documents, texts):
    windows = Counter(tuple(w[i : i + 35]) for w in map(words, texts.values()) for i in range(len(w) - 34))
    for row in remove_repeated_passages(documents).collect():
        text = words(texts[row.doc_id])
        drop = {j for i in range(len(text) - 34) if windows[tuple(text[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(w for i, w in enumerate(text) if i not in drop)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(text), len(drop), hashlib.sha256(kept).hexdigest())


def test_a_common_line_beside_many_texts_is_dealt_out(spark, monkeypatch):
    """Made-up texts, each there twice, all with one line of 30 words."""
    line = " ".join(f"h{i}" for i in range(30))
    texts = [f"{line} " + " ".join(f"t{n}x{i}" for i in range(40)) for n in range(200)]
    documents = spark.createDataFrame([(i, t + f" end{i}") for i, t in enumerate(texts * 2)], "doc_id long, text string")
    crowded = substring.crowded_anchors(documents, 35, 100, 1)
    codes = [word_codes(words(t)) for t in texts]
    windows = lambda crowded: Counter(a for c in codes for a in substring.split_anchors(c, 35, crowded).tolist())
    assert max(windows(crowded[:0]).values()) > 1000
    assert max(windows(crowded).values()) <= 100  # the most that was asked for
    monkeypatch.setattr(substring, "crowded_anchors", lambda *_: crowded)
    assert {(r.n_words, r.n_removed) for r in remove_repeated_passages(documents).collect()} == {(71, 70)}


def test_automaton_finds_the_longest_repeated_runs():
    """Made-up letters stand for words; one passage is there twice."""
    passages = {"abcabcabd": 1, "bcabx": 1, "xyzxy": 2, "aaaaa": 1}
    runs = Counter()
    for passage, times in passages.items():
        for i in range(len(passage)):
            for j in range(i + 1, len(passage) + 1):
                runs[passage[i:j]] += times
    automaton = SuffixAutomaton()
    for passage, times in passages.items():
        automaton.add(passage, times)
    repeated = automaton.repeated_lengths()
    for text in [*passages, "zabcabxyzxyq", "", "qq"]:
        longest = [max((j - i for i in range(j) if runs[text[i:j]] > 1), default=0) for j in range(1, len(text) + 1)]
        assert list(automaton.matches(text, repeated)) == longest


def test_shards_have_equal_bytes(documents, texts):
    rows = shard_documents(documents, 4).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest


def test_scores(documents, texts):
    """Pairs count by the power of two below them. A Bloom filter may take an unseen pair for a seen one, so a few scores are higher."""
    tokens = {i: [w.lower() for w in words(t)] + [b""] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, t in tokens.items() if not held_out[i] for w in t)
    pairs = Counter(p for i, t in tokens.items() if not held_out[i] for p in zip([b"", *t], t))
    total = sum(counts.values())
    rows = score_documents(documents).collect()
    assert len(rows) == len(texts)
    higher = 0
    for row in rows:
        text = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert row.base_score == pytest.approx(base)
        score = 0
        for before, word in zip([b"", *text], text):
            alone = (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))
            together = 2 ** (pairs[before, word].bit_length() - 1) if pairs[before, word] else 0
            score += math.log10(0.2 * together / counts[before] + 0.8 * alone if counts[before] else alone)
        assert row.score > score - 0.03 * len(text)
        higher += row.score > score + 0.03 * len(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[row.doc_id], len(text), total)
        assert row.n_known == sum(w in counts for w in text)
    assert higher <= len(rows) / 20
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_scores_do_not_depend_on_the_number_of_filter_ranges(documents):
    whole, ranged = ({r.doc_id: r for r in score_documents(documents, size).collect()} for size in (10**8, 3_000))
    assert whole.keys() == ranged.keys()
    # Other filters err on other pairs, so single scores may differ a little.
    assert sum(abs(whole[i].score - ranged[i].score) > 0.02 * whole[i].n_tokens for i in whole) <= len(whole) / 20
    assert all(whole[i].base_score == pytest.approx(ranged[i].base_score) for i in whole)


def test_count_filter_loses_no_key_and_seldom_invents_one():
    keys = np.random.default_rng(1).integers(0, 2**60, 40_000, np.uint64)
    kept, counts = keys[:20_000], np.arange(20_000) % 100 + 1
    levels = quantised(counts)
    parts = [(3, level, level_filter(kept[levels >= level], level)) for level in range(levels.max() + 1)]
    found = CountFilter(parts, 2, 2).least_counts(keys, np.full(len(keys), 3))
    assert (found[:20_000] >= 2.0**levels).all()
    assert (found[:20_000] > 2.0**levels).mean() < 0.01
    assert (found[20_000:] > 0).mean() < 0.01


def test_similar_vectors(spark):
    random = np.random.default_rng(7)
    centres = random.normal(size=(6, 8))
    vectors = [(centres[i % 6] + random.normal(size=8) * 0.25).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    labels = [None if i % 50 == 49 else i % 2 for i in range(len(vectors))]
    rows = similar_vectors(
        spark.createDataFrame([(i, l, v) for i, (l, v) in enumerate(zip(labels, vectors))], "vec_id long, label int, embedding array<double>")
    ).collect()
    usable = [i for i in range(305) if labels[i] is not None]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and cosine(vectors[a], vectors[b]) >= 0.93]
    degrees, roots = Counter(x for pair in linked for x in pair), groups(range(len(vectors)), linked)
    assert linked and len(rows) == len(vectors)
    assert all((r.n_links, r.component_id, r.kept) == (degrees[r.vec_id], roots[r.vec_id], roots[r.vec_id] == r.vec_id) for r in rows)


def test_mix_meets_targets(spark):
    sizes = {"a": 200, "b": 3000, "c": 2000, None: 1000}
    rows = [(i, "w " * 5, "en", s, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 5))]
    rows += [(9000, None, "en", "a", "x"), (9001, "", "en", None, "x")]
    mixed = mix(spark.createDataFrame(rows, SCHEMA))
    found = mixed.groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies")), F.first("source_size")).collect()
    # Weights 5, 2, 1, 5 share 9300 words; a, c and null reach limits until only b is below its own.
    targets = {r[0]: r[1] for r in found}
    assert sum(targets.values()) == pytest.approx(9300) and targets["a"] == 400 and targets[None] == 2000
    assert targets["b"] == pytest.approx(2 * targets["c"])
    assert all(abs(r[2] - r[1]) <= 15 and r[3] == sizes[r[0]] for r in found)
    assert mixed.agg(F.max("copies")).first()[0] == 2


def test_packing_plans_fill_rows():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 55, 30, 15, 70]] = [2, 3, 3, 4, 4, 4, 1]
    plan = plan_rows(counts, 100)
    used = Counter()
    for parts, times in plan:
        assert sum(parts) <= 100 and times > 0
        used.update({n: parts.count(n) * times for n in set(parts)})
    assert used == {n: c for n, c in enumerate(counts.tolist()) if c}
    assert sum(times for _, times in plan) == 10


def test_best_fit_takes_the_fullest_row():
    rows = best_fit_decreasing(np.array([50, 70, 30, 45, 5]), 100)
    assert sorted(map(sorted, rows)) == [[0, 3, 4], [1, 2]]


def test_packed_tokens_give_texts_back(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    found = {}
    for row in token_rows(documents, path, 1024).collect():
        tokens, positions, start = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4"), 0
        for end, doc_id, first in zip(row.segment_ends, row.doc_ids, row.doc_starts):
            found.setdefault(doc_id, {})[first] = tokens[start:end].tolist()
            assert positions[start:end].tolist() == list(range(end - start))
            start = end
    assert {i: sum((parts[s] for s in sorted(parts)), []) for i, parts in found.items()} == ids
    rows = pack_documents(documents, path, 1024).collect()
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
        part = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert (len(part), zlib.crc32(part.tobytes())) == (row.length, row.ids_crc32)
    assert max(ends.values()) <= 1024 and sum(ends.values()) == sum(map(len, ids.values()))


def test_measures(documents, texts):
    for row in with_measures(documents).collect():
        text = texts[row.doc_id] or ""
        own = words(text)
        windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
        repeated = {j for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if words(line)]
        want = (len(own), sum(len(w.decode()) for w in own), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == want


def test_cutoffs_need_enough_good_documents(spark):
    rows = [("many", 0, True)] * 900 + [("many", 9, False)] * 50 + [("few", 0, True)] * 50 + [("few", 9, False)] * 50
    rows += [("noisy", 9, True)] * 40 + [("noisy", 0, True)] * 900 + [("noisy", 9, False)] * 50
    found = choose_cutoffs(spark.createDataFrame(rows, "stratum string, step int, good boolean"))
    assert [tuple(r) for r in found.collect()] == [("many", 9)]


def test_empty_tables_and_filters_on_verdicts(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge(documents, labels).where("kept").select("doc_id").count() > 0
    empty = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [judge(empty, labels), mix(empty), near_duplicates(empty), remove_repeated_passages(empty)]
    results += [score_documents(empty), shard_documents(empty), pack_documents(empty, path), scan_licences(empty)]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_duplicates(documents, texts):
    def fingerprint(text):
        own = [w.lower() for w in words(text)]
        shingles = [b" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    roots = groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    rows = near_duplicates(documents).collect()
    assert {r.doc_id: (r.print % 2**64, r.component_id) for r in rows} == {i: (prints[i], roots[i]) for i in prints}


def test_licences(spark):
    texts = [
        (1, "Some prose.\nReleased under the MIT License."),
        (2, 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file.'),
        (3, "We compared the MIT License with others."),
        (4, None),
        (5, "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."),
    ]
    found = scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Apache-2.0", "CC-BY-NC-4.0"]}


APACHE_2_NOTICE = """\
Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.
"""
GPL_3_NOTICE = """\
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
BSD_START = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

"""
BSD_NAMES = """\
3. Neither the name of Writers Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

"""
BSD_END = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES.
"""
GNU_NOTICE = """\
This {} is free software; you can redistribute it and/or
modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation; either
version {} of the License, or (at your option) any later version.
"""
NOTICES = {
    "BSD-2-Clause": BSD_START + BSD_END,
    "BSD-3-Clause": BSD_START + BSD_NAMES + BSD_END,
    "BSD-4-Clause": BSD_START
    + "3. All advertising materials mentioning features or use of this software\n   must display the following acknowledgement:\n"
    + "   This product includes software developed by Writers Inc.\n\n"
    + BSD_NAMES.replace("3.", "4.")
    + BSD_END,
    "ISC": """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "MPL-2.0": """\
This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "GPL-2.0-or-later": GNU_NOTICE.format("program", "General", "2"),
    "GPL-2.0-only": """\
This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation.
""",
    "LGPL-2.0-or-later": GNU_NOTICE.format("library", "Library General", "2"),
    "LGPL-2.1-or-later": GNU_NOTICE.format("library", "Lesser General", "2.1"),
    "LGPL-3.0-or-later": GNU_NOTICE.format("library", "Lesser General", "3"),
    "AGPL-3.0-or-later": GNU_NOTICE.format("program", "Affero General", "3"),
    "Unlicense": """\
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.
""",
    "CC0-1.0": """\
To the extent possible under law, A. Writer has waived all copyright and
related or neighboring rights to Some Work. This work is published from: Norway.
""",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.\n",
}


def licences_of(spark, texts):
    """Licences per text, for texts as they are, in comments below a made-up owner's line, and with other line breaks."""
    forms = {}
    for name, text in texts.items():
        lines = ["Copyright 2020 A. Writer", "", *text.splitlines()]
        forms[name, "plain"] = text
        forms[name, "hash"] = "\n".join(f"# {line}".rstrip() for line in lines) + "\nimport os\n"
        forms[name, "star"] = "/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint x;\n"
        forms[name, "narrow"] = "\n\n".join(textwrap.fill(part, 34) for part in text.split("\n\n"))
    rows = scan_licences(spark.createDataFrame([(*k, t) for k, t in forms.items()], "name string, form string, text string"))
    return {(r.name, r.form): r.licences for r in rows.collect()}


def test_standard_notices_in_any_layout(spark):
    found = licences_of(spark, {"Apache-2.0": APACHE_2_NOTICE, "GPL-3.0-or-later": GPL_3_NOTICE})
    assert len(found) == 8 and found == {key: [key[0]] for key in found}


def test_notices_of_common_licences(spark):
    found = licences_of(spark, NOTICES)
    assert len(found) == 4 * len(NOTICES) and found == {key: [key[0]] for key in found}


def test_every_licence_sentence_has_a_mark():
    assert [s for s in SENTENCES.values() if not any(mark in s for mark in MARKS)] == []
    assert {part for _, parts in RULES for part in parts} == SENTENCES.keys()


def test_everyday_licence_lines(spark):
    long_name = " ".join(["The Regents and Fellows of the Old University"] * 4)
    texts = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Some prose.\nThis software is licensed under the Apache License, Version 2.0.\n": ["Apache-2.0"],
        "// SPDX-License-Identifier: MIT\nimport os\n": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;": ["GPL-2.0-or-later"],
        f"To the extent possible under law, {long_name} has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "The list says which project is licensed under the MIT License and which isn't.": [],
        "SPDX-License-Identifier lines such as MIT are short.": [],
        textwrap.fill(NOTICES["Unlicense"].replace("\n", " "), 20): ["Unlicense"],
    }
    found = scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: r.licences for r in found} == texts


def test_scores_where_a_batch_is_all_held_out(spark):
    """Of the ids up to 40, some are in the held-out fold; each is a table of its own here, and all null texts are one."""
    held = next(i for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 1)
    for rows in ([(held, "one two")], [(held, None)], [(i, None) for i in range(9)]):
        found = score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
        assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
        assert all(math.isfinite(r.score) and r.score <= 0 for r in found)


def test_repeated_labels_and_documents_change_no_cutoff(spark):
    """260 labelled documents prove no cutoff, however often their rows are repeated."""
    rows = [(i, "good words " * 10, "en") for i in range(200)] + [(i, "# bad " * 10, "en") for i in range(200, 260)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(260)], "doc_id long, quality int")
    once = {r.doc_id: r.kept for r in judge(documents, labels).collect()}
    for docs, marks in ((documents, labels.union(labels).union(labels)), (documents.union(documents), labels)):
        assert {r.doc_id: r.kept for r in judge(docs, marks).collect()} == once
