"""Language, packing, rules, quality scores and licenses on small made-up texts."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lumenstat.llm import language_id, license_scan, packing, quality_model, quality_rules
from tests.llm.conftest import words

ODD = [None, "", "  \n ", "a", "word " * 30_000, "é ß\tñ\r\n\x0b日本語  x", "it's 12,000!!  <|endoftext|>\n\n done now"]


def test_languages_are_told_apart(documents):
    rng = random.Random(4)
    known = {letters: words(rng, 400, letters) for letters in ("abcde", "vwxyz")}
    make = lambda letters: " ".join(rng.choices(known[letters], k=80))
    model = language_id.dictionaries({"aa": [make("abcde") for _ in range(80)], "zz": [make("vwxyz") for _ in range(80)]})
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "s") for i in range(40)] + [(100 + i, t, "s") for i, t in enumerate([None, "", "12 !?"])]
    got = {r["doc_id"]: r for r in language_id.identify(documents(rows, {"_text": 1}), model).collect()}
    assert all(got[i]["lang_pred"] == ("aa" if i % 2 else "zz") and got[i]["accepted"] for i in range(40))
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 and not got[i]["accepted"] for i in range(100, 103))
    assert {r["lang_pred"] for r in language_id.identify(documents(rows), {}).collect()} == {"und"}


def test_a_scarce_language_leaves_the_others_whole(spark):
    rng = random.Random(14)
    known = {letters: words(rng, 400, letters) for letters in ("abcde", "vwxyz")}
    make = lambda letters, k=80: " ".join(rng.choices(known[letters], k=k))
    rows = [(make("abcde"), "aa") for _ in range(70)] + [(make("vwxyz", 4000), "zz") for _ in range(70)]
    rows += [("copy abcde", "aa")] * 500 + [("mnop", "rare"), ("12 34", "digits"), ("", "empty"), (None, "none"), ("no label", None)]
    samples = language_id.sample_texts(spark.createDataFrame(rows, "text string, lang string"))
    assert {k: (len(v), len(set(v))) for k, v in samples.items()} == {"aa": (64, 64), "zz": (64, 64), "rare": (1, 1)}
    model = language_id.Compressors(language_id.dictionaries(samples | {"digits": ["12 34"]}))
    for i in range(40):
        language, _, margin = model.classify(make("abcde" if i % 2 else "vwxyz"))
        assert language == ("aa" if i % 2 else "zz") and margin >= 0.005


def test_piece_ids_are_those_of_the_tokenizer(documents):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    rows = [(i, t, "s") for i, t in enumerate(ODD)]
    got = packing.token_pieces(documents(rows)).collect()
    for i, text, _ in rows:
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert all(r["length"] == 2048 for r in pieces[1:]) and sum(r["length"] for r in pieces) == len(ids)
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())


def test_packing_is_valid_and_near_its_bound(spark):
    rng = random.Random(5)
    rows = [(i, 0, 0, rng.choice([2048, rng.randint(1, 2047), rng.randint(1, 200)]), i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack(pieces, pieces_per_task=500).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(rows)
    sequences = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 2048
    bound = packing.fewest_sequences(np.bincount([r[3] for r in rows], minlength=2049), 2048)
    assert bound <= len(sequences) <= bound + 2
    assert packing.pack(pieces.limit(0)).count() == 0


def test_copies_are_packed_with_other_lengths(spark):
    rows = [(1, 0, 0, 1200, 7)] * 1000 + [(i, 0, 0, 800, i) for i in range(2, 2002)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack(pieces, pieces_per_task=500)
    assert got.count() == len(rows)
    assert 1500 <= got.select("sequence_id").distinct().count() <= 1506  # 1000 of 1200 + 800, 500 of 800 + 800


def test_bound_counts_pieces_that_can_not_share():
    assert packing.fewest_sequences(np.bincount([6, 6, 6], minlength=11), 10) == 3
    assert packing.fewest_sequences(np.bincount([5, 5, 5], minlength=11), 10) == 2


def measured(text):
    text = text or ""
    w = [x for x in "".join(" " if c in quality_rules.SPACES else c for c in text).split(" ") if x]
    seen, again = {}, set()
    for i in range(len(w) - 4):
        seen.setdefault(tuple(w[i : i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            again |= {i + k for i in places for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(quality_rules.SPACES)]
    return len(w), sum(map(len, w)), sum(c in quality_rules.SYMBOLS for c in text), len(lines) - len(set(lines)), len(again)


def test_rules_measure_whole_texts(documents):
    rng = random.Random(6)
    texts = [*ODD[:4], ODD[5], ODD[6], "x y z # | <b>\nx y z # | <b>\n\n \nq"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(60)]
    got = quality_rules.judge(documents([(i, t, "s") for i, t in enumerate(texts)], {"failed": 1, "words": 2})).collect()
    assert len(got) == len(texts)
    for r in got:
        n, chars, symbols, lines, repeated = measured(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (n, chars, symbols, lines, repeated)
        assert r["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (r["kept"] and r["base_failed"])


def test_ablation_counts_what_a_rule_alone_removes(spark):
    few, lines = quality_rules.mask(["few_words"]), quality_rules.mask(["repeated_lines"])
    ledger = spark.createDataFrame([(few,), (few,), (few | lines,), (lines,), (0,)], "failed long")
    got = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(ledger, "v1").collect()}
    assert got["few_words"] == (3, 2) and got["repeated_lines"] == (2, 1) and got["symbols"] == (0, 0)


def test_scores_on_held_out_documents(documents, spark):
    rng = random.Random(8)
    good = lambda: ". ".join(" ".join(words(rng, 9)).capitalize() for _ in range(8))
    bad = lambda: " ".join([rng.choice(words(rng, 2)) + "###"] * 70)
    rows = [(i, good() if i % 3 else bad(), "s") for i in range(300)] + [(900, None, "s"), (901, "", "s")]
    labels = spark.createDataFrame([(i, 1 if i % 3 else 0) for i in range(200)] + [(900, None), (None, 1)], "doc_id long, label int")
    docs = documents(rows, {"stats": 1, "label": 0})
    got = {r["doc_id"]: r["score"] for r in quality_model.score_documents(docs, labels).collect()}
    assert len(got) == len(rows) and got[900] == got[901] and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert {r["score"] for r in quality_model.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_licenses_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/LICENSE.txt", "Released under the MIT License."),
        ("a/x.py", "code\n# Licensed under CC BY-NC 4.0.\nmore"), ("a/y.py", "code"), ("a/b/c/d/z.py", None),
        ("other/y.py", "words of no right"), ("top.py", ""), (None, "Released under the MIT License."),
    ]
    got = license_scan.scan(spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit(1))).collect()
    assert [r["license"] for r in got if r["path"] is None] == ["MIT"]
    assert {r["path"]: (r["license"], r["from_dir"]) for r in got if r["path"]} == {
        "a/LICENSE": ("Apache-2.0", None), "a/b/LICENSE.txt": ("MIT", None), "a/x.py": ("CC-BY-NC-4.0", None),
        "a/y.py": ("Apache-2.0", "a"), "a/b/c/d/z.py": ("MIT", "a/b"), "other/y.py": (None, None), "top.py": (None, None),
    }
    assert len(got) == len(files)


def test_wrapped_headers_have_their_own_license(spark):
    """Headers as their publishers word them, in several kinds of comments."""
    gnu = (
        "This {} is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
        "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    )
    warranty = "\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY."
    headers = {
        "GPL-3.0": gnu.format("program", ":", "General Public License", ",", 3) + warranty,
        "GPL-2.0": gnu.format("program", ";", "General Public License", ";", 2) + warranty,
        "LGPL-2.1": gnu.format("library", ";", "Lesser General Public\nLicense", ";", 2.1) + warranty,
        "AGPL-3.0": gnu.format("program", ":", "Affero General Public License", ",", 3) + warranty,
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
        "was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
        "compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "BSD-2-Clause": license_scan._BSD.format("").replace(". ", ".\n\n"),
        "BSD-3-Clause": license_scan._BSD.format(license_scan._NO_NAMES).replace(", ", ",\n"),
    }
    marks = {"hash": ("", "# ", ""), "slashes": ("", "// ", ""), "star": ("/*\n", " * ", "\n */"), "none": ("", "", "")}
    files = []
    for name, header in headers.items():
        for kind, (begin, mark, end) in marks.items():
            text = begin + "\n".join((mark + line).rstrip() for line in ("Copyright (c) 2020 Some One\n\n" + header).split("\n")) + end
            # a license without comment marks has a file of its own
            files.append((f"{name}/{kind}/" + ("LICENSE" if kind == "none" else "x.c"), text + ("" if kind == "none" else "\nimport code\n")))
    got = license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in got} == {path: path.partition("/")[0] for path, _ in files}
    assert license_scan.scan(spark.createDataFrame([], "path string, text string")).count() == 0
