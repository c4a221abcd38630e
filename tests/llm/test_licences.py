import re

from retainery.llm.licences import find_licences
from retainery.llm.queries import document_licences

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def brute(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_names_stand_where_a_plain_search_finds_them(table, odd_texts):
    texts = ["Under the MIT License, under the mit-license. CC-BY-NC cc by nc", "apache License, Version 2.0", "under the mit",
             "mit license", "the ünder the mit license", "under the mit license" * 3, *odd_texts]
    for row in find_licences(table(texts)).collect():
        found = sorted((x.start, x.label) for x in row.licences if x.name)
        assert (row.n_words, found) == brute(texts[row.doc_id])


def test_notices_are_scored_by_what_surrounds_them(table):
    notice = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met")
    texts = [notice, "redistribution and use in source and binary forms is a phrase", "gnu general public license, version 3",
             "redistribution of binary forms", notice.replace("permitted", "allowed")]
    rows = {r.doc_id: [(x.label, round(x.score, 2)) for x in r.licences] for r in find_licences(table(texts)).collect()}
    assert rows == {0: [("bsd", 1.0)], 1: [("bsd", 0.5)], 2: [("gpl-3", 1.0)], 3: [], 4: [("bsd", 0.94)]}


def test_gnu_notices_of_source_files(table):
    notice = (" * This {} is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} Public License as "
              "published by\n * the Free Software Foundation{} version {} of the License, or\n * (at your option) any later version.")
    cases = [("program", ":", "General", ", either", "3", "gpl-3"), ("program", ";", "General", "; either", "2", "gpl-2"),
             ("library", ";", "Lesser General", "; either", "2.1", "lgpl-2.1"), ("library", ";", "Library General", "; either", "2", "lgpl-2"),
             ("library", ";", "Lesser General", "; either", "2", "lgpl-2"), ("library", ":", "Lesser General", ", either", "3", "lgpl-3"),
             ("program", ":", "Affero General", ", either", "3", "agpl-3"), ("program", ";", "General", ";", "2", "gpl-2")]
    found = find_licences(table([notice.format(*case[:-1]) for case in cases])).collect()
    assert {r.doc_id: [(x.label, x.score) for x in r.licences] for r in found} == {k: [(case[-1], 1.0)] for k, case in enumerate(cases)}


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for row in document_licences(spark, sf001).collect():
        n_words, places = brute(texts[row.doc_id])
        starts = [start for start, _ in places] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n_words, len(places), starts[0], starts[-1])
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
