"""Corpus jobs on documents, against plain versions of the same rule and on odd rows. All texts are made up for the test."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from hazecast.llm import jaccard_join, licences, mixing, packing, pseudonyms, quality, token_planes
from hazecast.llm.tokens import encoder, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, set_key string, row_key string, draw string, doc string"
ODD = [None, "", "   \n\t ", "one", "One two", "x" * 5000, "été, naïve word  two  spaces\n\n end "]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n)]


def frame(spark, texts, ids=None, sources=None):
    """Documents with further columns whose names the jobs use themselves."""
    rows = [((ids or range(1, len(texts) + 1))[i], x, "en", sources[i] if sources else "s", "k", "r", "d", "o") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def plain_groups(ids, texts, width, percent):
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if (w := words(x)) else set() for x in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if x == group[b] else x for x in group]
    return {ids[i]: (len(sets[i]), min(ids[j] for j in range(len(ids)) if group[j] == group[i])) for i in range(len(ids))}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, width, percent):
    draw, texts = random.Random(3), [*ODD]
    for seed, size in enumerate((8, 12, 40, 90, 300)):
        base = prose(seed, size)
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            changed = list(base)
            for _ in range(edits):
                changed[draw.randrange(size)] = "edit" + str(draw.random())
            texts.append(" ".join(changed).upper() if edits == 1 else " ".join(changed))
    ids = draw.sample(range(1000), len(texts))
    found = jaccard_join.similar_groups(frame(spark, texts, ids), width, percent).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == plain_groups(ids, texts, width, percent)
    assert len(found) == len(ids)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(prose(1, 60))
    docs = frame(spark, [text, text, text + " more", None, "", " ".join(prose(2, 60)), text], [5, 2, 9, 7, 8, 4, None])
    kept = jaccard_join.one_of_each_group(docs.union(docs.where("doc_id = 4")))
    assert kept.columns == docs.columns
    assert sorted(x.doc_id for x in kept.where("doc_id is not null").collect()) == [2, 4, 7, 8]
    assert jaccard_join.one_of_each_group(docs.limit(0)).count() == 0


def test_documents_without_an_id_link_others(spark):
    base = prose(5, 60)
    texts = [" ".join([*(f"new{i}" for i in range(edits)), *base[edits:]]) for edits in (0, 4, 8)]
    ids = [3, None, 1, None, None]
    assert {x.component_id for x in jaccard_join.similar_groups(frame(spark, [texts[0], texts[2]], [3, 1]), 3, 80).collect()} == {1, 3}
    found = jaccard_join.similar_groups(frame(spark, [*texts, texts[1], texts[1].upper()], ids), 3, 80).collect()
    assert sorted((x.doc_id or 0, x.component_id) for x in found) == [(0, 1), (0, 1), (0, 1), (1, 1), (3, 1)]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 3)
    base = prose(4, 80)
    texts = [" ".join([*base[:i], "new" + str(i), *base[i + 1 :]]) for i in range(0, 80, 6)]
    found = jaccard_join.similar_groups(frame(spark, texts), 3, 90).collect()
    assert {x.component_id for x in found} == {1}


def test_blocks_of_large_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 3)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    draw, base = random.Random(8), prose(8, 60)
    texts = [" ".join(f"new{draw.random()}" if draw.random() < share else x for x in base) for share in (0.01, 0.03, 0.05) for _ in range(12)]
    found = jaccard_join.similar_groups(frame(spark, texts), 3, 80).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == plain_groups(range(1, 37), texts, 3, 80)


def test_connected_members_of_a_large_group_are_not_compared_again(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 10)
    members = spark.range(1, 1001).selectExpr("1L AS hub", "0L AS odd", "id AS set_key")
    connected = spark.range(1, 1001).selectExpr("id AS node", "1L AS component")
    assert jaccard_join.other_blocks(members, connected).count() == 0
    blocks = jaccard_join.other_blocks(members, connected.where("node > 2 OR node = 1"))
    assert blocks.count() == 999 + 101  # one set meets all others, block by block, and stands in its own block too


def test_close_sets_equal_a_comparison_of_all_pairs():
    draw = np.random.default_rng(2)
    family = np.where(draw.random((300, 20)) < 0.15, draw.integers(0, 16, (300, 20)), draw.integers(0, 16, 20))
    parts = np.concatenate([family, draw.integers(0, 16, (100, 20))]).astype(np.uint64)
    upper = draw.random(400) < 0.5
    near = (parts[:, None] != parts).sum(2) <= 3
    near &= (upper[:, None] | upper) & ~np.eye(400, dtype=bool)
    found = jaccard_join.close_sets([jaccard_join.sketch(x << np.uint64(60)) for x in parts], upper, 3)
    assert found.tolist() == near.any(1).tolist() and 0 < found.sum() < 300


def test_encoder_equals_the_tokenizer():
    own, plain = encoder(vocabulary_path(None)), Tokenizer.from_file(vocabulary_path(None))
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a", "Bc", " ", "\n", "\t", ".", "'s", "\u0085", "é", "5", "　", "<|endoftext|>"], k=draw.randint(0, 14))) for _ in range(3000)]
    want = [np.array(x.ids, "<u4").tobytes() for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert own.encode(texts) == want
    assert own.encode(["<|endoftext|>"]) == [(50256).to_bytes(4, "little")]


def test_pieces_hold_each_id_once(spark):
    texts = [*ODD, " ".join(prose(6, 3000))]
    ids = [x + (1).to_bytes(4, "little") for x in encoder(vocabulary_path(None)).encode([x or "" for x in texts])]
    rows = packing.binary_pieces(frame(spark, texts)).orderBy("doc_id", "start").collect()
    for doc_id, want in enumerate(ids, 1):
        own = [x for x in rows if x.doc_id == doc_id]
        assert b"".join(bytes(x.ids) for x in own) == want
        assert all(x.length & (x.length - 1) == 0 and x.length <= 2048 and x.doc_tokens == len(want) // 4 for x in own)
    assert len({x.sequence_id for x in rows}) == len(rows)
    assert packing.binary_pieces(frame(spark, texts).limit(0)).count() == 0


def test_id_files_give_back_what_was_written(spark, scratch):
    texts = [*ODD, " ".join(prose(7, 900)), "same id"]
    keys = [9, 3, 7, 1, None, 4, 8, 2, 2]
    files = token_planes.write_ids(frame(spark, texts, keys), scratch + "/ids", block_ids=64)
    rows = sorted(token_planes.read_ids(files).collect(), key=lambda x: x.start)
    assert [x.doc_id for x in rows] == [None, 1, 2, 2, 3, 4, 7, 8, 9]
    assert [x.start for x in rows] == [sum(y.n_tokens for y in rows[:i]) for i in range(len(rows))]
    want = Counter(zlib.crc32(x + bytes(4)) for x in encoder(vocabulary_path(None)).encode([x or "" for x in texts]))
    assert Counter(zlib.crc32(bytes(x.ids)) for x in rows) == want
    assert token_planes.read_ids(token_planes.write_ids(frame(spark, ["a"]).limit(0), scratch + "/none")).count() == 0


def test_sources_fill_up_to_their_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 500), (None, 1000)], "source string, source_size long")
    found = {x.source: x.target for x in mixing.targets(sizes, (5, 2, 1), 3).collect()}
    # a and b are full at three passes; the rest is shared 1 to 5 (null takes the first weight again).
    assert found["a"] == 30 and found["b"] == 300
    assert found["c"] == pytest.approx(1280 / 6) and found[None] == pytest.approx(1280 * 5 / 6)


def test_mixture_is_near_its_targets_and_repeatable(spark):
    draw = random.Random(8)
    texts = [" ".join(["w"] * draw.randint(1, 30)) for _ in range(600)] + [None, ""]
    docs = frame(spark, texts, sources=[draw.choice(["a", "b", "b", "b", "c", None]) for _ in texts])
    rows = mixing.taken_words(docs).collect()
    for source in {(x.source_size, x.target) for x in rows}:
        assert abs(sum(x.taken for x in rows if (x.source_size, x.target) == source) - source[1]) <= 1
    assert all(x.taken <= 3 * x.size for x in rows)
    first, second = (Counter(x.doc_id for x in mixing.mix(docs).collect()) for _ in range(2))
    assert first == second and mixing.mix(docs).columns == docs.columns
    assert all(first[x.doc_id] * x.size == x.taken for x in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_documents_without_words_are_taken_no_more_often_than_others(spark):
    texts = ["w " * 10] * 3 + [""] * 5 + ["w " * 1000] * 9
    docs = frame(spark, texts, sources=["a"] * 8 + ["b"] * 9)
    taken = Counter(x.doc_id for x in mixing.mix(docs).collect())
    assert all(taken[i] == 3 for i in range(1, 9))


def test_no_further_document_brings_a_source_nearer_to_its_target(spark):
    draw = random.Random(3)
    texts = ["w " * draw.randint(1, 3000) for _ in range(80)]
    rows = mixing.taken_words(frame(spark, texts, sources=["a", "b"] * 40)).collect()
    for target in {x.target for x in rows}:
        own = [x for x in rows if x.target == target]
        missing = target - sum(x.taken for x in own)
        least = min(x.taken // x.size for x in own)
        assert all(abs(missing - x.size) >= abs(missing) for x in own if x.taken // x.size == least)


def test_statistics_and_verdicts(spark):
    line = " ".join(prose(9, 12))
    texts = [" ".join(prose(i, 120)) for i in range(10, 60)] + [*ODD, "\n".join([line] * 9), " ".join(x + "***" for x in prose(70, 120)), "a b c a b c d"]
    rows = {x.doc_id: x for x in quality.judge(frame(spark, texts)).collect()}
    for doc_id, text in enumerate(texts, 1):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        x = rows[doc_id]
        assert (x.n_words, x.word_chars, x.n_dup_lines, x.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert x.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert sorted(x for x in rows if rows[x].kept) == list(range(1, 51))
    kept = quality.good_documents(frame(spark, texts))
    assert kept.count() == 50 and kept.columns == frame(spark, texts).columns
    assert quality.good_documents(kept.limit(0)).count() == 0


def least_determinant(rows, spreads, starts=50):
    """Centre and covariance of the tightest three quarters of ``rows`` that any of many random starts leads to."""
    draw, core, best = np.random.default_rng(1), -(-3 * len(rows) // 4), (np.inf,)
    for _ in range(starts):
        near = draw.choice(len(rows), 5, replace=False)
        for _ in range(20):
            centre, spread = rows[near].mean(0), quality.CORE_FACTOR * np.cov(rows[near].T, bias=True) + np.diag(spreads**2)
            off = rows - centre
            near = np.argsort(np.einsum("ni,ij,nj->n", off, np.linalg.inv(spread), off))[:core]
        best = min(best, (np.linalg.det(spread), centre.tolist(), spread.tolist()))
    return np.array(best[1]), np.array(best[2])


def test_outliers_are_those_of_the_least_determinant(spark):
    """Two groups with measures of their own, a tenth of each far off and close together."""
    draw = np.random.default_rng(5)
    spreads = np.array([quality.SPREADS[x] for x in quality.MEASURES]) * quality.STEPS
    groups = {}
    for name, rows in (("a", 200), ("b", 90)):
        mixed = draw.standard_normal((rows, 4)) @ draw.uniform(-300, 300, (4, 4)) + 1000
        mixed[: rows // 10] = 9000 + draw.standard_normal((rows // 10, 4)) * 20
        groups[name] = np.round(mixed).astype(int)
    table = spark.createDataFrame([(k, *map(int, x)) for k, rows in groups.items() for x in rows], ["key", *quality.MEASURES])
    found = table.join(quality.estimate(table), "key").select("key", *quality.MEASURES, quality._distance().alias("distance")).collect()
    for name, rows in groups.items():
        centre, spread = least_determinant(rows.astype(float), spreads)
        want = {tuple(x): (x - centre) @ np.linalg.inv(spread) @ (x - centre) for x in rows}
        own = {tuple(x[1:5]): x.distance for x in found if x.key == name}
        clear = [x for x in want if not 0.7 < want[x] / quality.FAR < 1.4]
        assert len(clear) > 0.9 * len(want) and all((own[x] > quality.FAR) == (want[x] > quality.FAR) for x in clear)
        assert sum(x > quality.FAR for x in own.values()) >= len(rows) // 10


def test_pseudonyms_keep_format_and_links(spark):
    """Card numbers, addresses and passwords are invented."""
    texts = ["card 4111111111111111 and 4111 1111 1111 1111.", "again 4111111111111111", "wrong 4111111111111112 300.1.1.1 2001-02-30", "ip 10.20.30.40, born 1980-02-29", "mail jo.doe@mail.example.com now", "password=abc123abc123 +1 (234) 555-0199", None, "", "clean text 12 of 2020"]
    rows = {x.doc_id: x for x in pseudonyms.pseudonymised(frame(spark, texts), "key", counted=True).collect()}
    new = rows[2].text.removeprefix("again ")
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(new)))
    assert new != "4111111111111111" and len(new) == 16 and total % 10 == 0
    assert rows[1].text == f"card {new} and {' '.join(new[i : i + 4] for i in range(0, 16, 4))}."
    assert [rows[i].text for i in (3, 7, 8, 9)] == [texts[i - 1] for i in (3, 7, 8, 9)]
    assert re.fullmatch(r"ip \d+\.\d+\.\d+\.\d+, born \d{4}-\d\d-\d\d", rows[4].text) and "10.20.30.40" not in rows[4].text
    assert "jo.doe" not in rows[5].text and "abc123" not in rows[6].text and "555-0199" not in rows[6].text
    assert [rows[i].n_replaced for i in range(1, 10)] == [2, 1, 0, 2, 1, 2, 0, 0, 0]


def test_long_secrets_are_replaced_whole(spark):
    """The secret is invented."""
    secret = "Ab3/" * 2000
    row = pseudonyms.pseudonymised(frame(spark, [f"token={secret} end"]), "key", counted=True).first()
    new = row.text.removeprefix("token=").removesuffix(" end")
    assert re.fullmatch("(?:[A-Z][a-z][0-9]/){2000}", new) and row.n_replaced == 1
    assert not any(new[i : i + 40] == secret[i : i + 40] for i in range(0, len(secret), 40))


def test_dates_with_slashes_are_read_in_both_orders(spark):
    """The dates are invented."""
    texts = ["1990-12-25", "25/12/1990", "12/25/1990", "25.12.1990", "31/04/1990", "13/13/1990"]
    new = {x.doc_id: x.text for x in pseudonyms.pseudonymised(frame(spark, texts), "key").collect()}
    year, month, day = new[1].split("-")
    assert new[1] != texts[0]
    assert [new[i] for i in (2, 3, 4)] == [f"{day}/{month}/{year}", f"{month}/{day}/{year}", f"{day}.{month}.{year}"]
    assert [new[5], new[6]] == texts[4:]


def account(country, rest):
    """An invented account number with its check digits."""
    return f"{country}{98 - int(''.join(str(int(x, 36)) for x in rest + country + '00')) % 97:02}{rest}"


def test_accounts_addresses_and_social_security_numbers(spark):
    """All numbers are invented."""
    german, british = account("DE", "370400440532013000"), account("GB", "NWBK60161331926819")
    spaced = " ".join(german[i : i + 4] for i in range(0, 22, 4))
    texts = [f"a {german} b", f"{spaced} 2020 WORD", british, "DE00370400440532013000", "ssn 123-45-6789.", "000-12-3456 666-12-3456 900-12-3456 123-00-4567",
             "2001:db8:0:1:2:3:4:5 and 2001:db8::1, FE80::1", "std::abc 12:30:45 a::b 2001:db8:1", "also 123-45-6789", "at 2001:db8::1"]
    new = {x.doc_id: x.text for x in pseudonyms.pseudonymised(frame(spark, texts), "key").collect()}
    for old, found in ((german, new[1][2:-2]), (british, new[3])):
        assert found != old and found == account(found[:2], found[4:]) and re.sub(r"\d", "0", found) == re.sub(r"\d", "0", old)
    assert new[2] == " ".join(new[1][2:-2][i : i + 4] for i in range(0, 22, 4)) + " 2020 WORD"
    assert [new[i] for i in (4, 6, 8)] == [texts[i - 1] for i in (4, 6, 8)]
    assert re.fullmatch(r"ssn \d{3}-\d\d-\d{4}\.", new[5]) and new[5] != texts[4] and new[9] == "also " + new[5][4:-1]
    one, two, three = re.fullmatch("(20[0-9a-f:]+) and (20[0-9a-f:]+), (FE[0-9A-F:]+)", new[7]).groups()
    assert [re.sub("[0-9A-Fa-f]", "x", x) for x in (one, two, three)] == ["xxxx:xxx:x:x:x:x:x:x", "xxxx:xxx::x", "xxxx::x"]
    assert one not in texts[6] and new[10] == "at " + two and two != "2001:db8::1"


def test_without_a_key_pseudonyms_differ_from_run_to_run(spark, monkeypatch):
    """The number is invented."""
    docs = frame(spark, ["+1 (234) 555-0199", "+1 (234) 555-0199", None])
    monkeypatch.delenv(pseudonyms.KEY_VARIABLE, raising=False)
    runs = [[x.text for x in pseudonyms.pseudonymised(docs).orderBy("doc_id").collect()] for _ in range(2)]
    assert all(x[0] == x[1] and x[2] is None for x in runs) and runs[0] != runs[1]
    monkeypatch.setenv(pseudonyms.KEY_VARIABLE, "key")
    assert pseudonyms.pseudonymised(docs).collect() == pseudonyms.pseudonymised(docs, "key").collect()
    assert pseudonyms.pseudonymised(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length, base", [(2, 10), (3, 10), (3, 16)])
def test_digit_strings_are_permuted(spark, length, base):
    from pyspark.sql import functions as F
    texts = spark.range(base**length).select(F.lpad(F.lower(F.conv(F.col("id").cast("string"), 10, base)), length, "0").alias("x"))
    new = [x[0] for x in texts.select(pseudonyms._permuted_digits(F.col("x"), "key", "test", base)).collect()]
    assert set(new) == {x.x for x in texts.collect()}


def test_permutation_has_no_collisions(spark):
    from pyspark.sql import functions as F
    pairs = spark.range(7 * 11).select(pseudonyms.feistel(F.floor(F.col("id") / 11), F.col("id") % 11, (F.lit(7), F.lit(11)), "key", "test").alias("x"))
    assert {(x.left, x.right) for x in pairs.select("x.*").collect()} == {(a, b) for a in range(7) for b in range(11)}


def test_licence_notices_with_errors(spark):
    texts = ["Released under the MIT License.", "Relesed undr the mit-license", "under the mit licensed work", "x CC BY-NC y cc by nc", None, "", "all rights were reserved"]
    rows = {x.doc_id: x for x in licences.licence_places(frame(spark, texts)).collect()}
    exact = {i: [(p.label, p.first_word) for p in rows[i].places if p.errors == -1] for i in rows}
    assert exact == {1: [("mit", 1)], 2: [], 3: [], 4: [("cc-by-nc", 1), ("cc-by-nc", 5)], 5: [], 6: [], 7: []}
    assert [(p.label, p.errors) for p in rows[2].places] == [("mit", 2)]
    assert [rows[i].n_words for i in range(1, 8)] == [5, 5, 5, 8, 0, 0, 4]


def test_every_close_variant_of_a_notice_is_found():
    draw = random.Random(11)
    for notice, (label, naming) in licences.NOTICES.items():
        free = [x.start() + i for x in re.finditer(r"\w+", notice) if x[0] not in naming.split() for i in range(len(x[0]))]
        for _ in range(20):
            text = list(notice)
            for _ in range(len(notice) // licences.CHARACTERS_AN_ERROR):
                at = draw.choice(free)
                text[at] = "q"
            assert label in {x[0] for x in licences.scan("some words " + "".join(text) + " more words")[1]}


def test_vocabulary_comes_from_the_environment():
    assert vocabulary_path(None).startswith(os.environ["TOKENIZER_DIR"]) and vocabulary_path("/x") == "/x"


def test_other_licences_do_not_get_a_label():
    for text, label in {"Licensed under the Apache License, Version 1.1": "apache-2", "licensed under the Apache License, Version 1.0": "apache-2",
                        "licensed under CC BY-ND 4.0": "cc-by-nc", "Released under the MS license": "mit"}.items():
        assert label not in {x[0] for x in licences.scan(text)[1]}
    own = {"licensed under the sunshine licence": ("sunshine", "sunshine")}
    assert [x[0] for x in licences.scan("Licenced under the Sunshine licence", own)[1]] == ["sunshine"]


def test_scan_equals_a_search_without_seeds():
    draw = random.Random(12)
    patterns = licences._search(tuple(licences.NOTICES.items()))[1]
    for _ in range(150):
        notice = draw.choice(list(licences.NOTICES))
        text = list(f"some words {notice} and more")
        for _ in range(draw.randrange(8)):
            text[draw.randrange(len(text))] = draw.choice(["", "q", "x", "ab", " "])
        text = " ".join("".join(text).split())
        found = {x[0] for x in licences.scan(text)[1] if x[3] >= 0}
        best = {label: wanted.search(text) for wanted, _, label in [patterns[notice]]}
        for label, match in best.items():
            assert (label in found) == bool(match and sum(match.fuzzy_counts) <= patterns[notice][1]), text
