"""Licences named or quoted in text, found through their rarest words.

Every licence has a mandatory key phrase and a notice around it. The phrase's rarest word in the
corpus leads to the places where the phrase may stand, its second rarest must stand at the right
distance, and then the whole phrase is compared. How much of the notice surrounds it gives the
score. Everything is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits; everything beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Least share of a notice's words that must stand in place.
LEAST_SHARE = 0.5


@dataclass(frozen=True)
class Licence:
    """A licence's label, its key phrase, and the notice that contains the phrase."""

    label: str
    phrase: str
    notice: str = ""

    @property
    def words(self) -> list[str]:
        return self.phrase.split()

    @property
    def notice_words(self) -> dict[int, str]:
        """The notice's words by their distance from the start of the phrase."""
        notice = (self.notice or self.phrase).split()
        size = len(self.words)
        start = next(k for k in range(len(notice)) if notice[k:k + size] == self.words)
        return {k - start: word for k, word in enumerate(notice)}


def _gnu(label: str, name: str, version: str) -> tuple[Licence, ...]:
    """A GNU licence with its version right behind its name or, as in source files, behind its publisher."""
    name = f"gnu {name} public license"
    published = f"{name} as published by the free software foundation"
    phrases = f"{published} version {version}", f"{published} either version {version}"
    return Licence(label, f"{name} version {version}"), *(Licence(label, x, f"under the terms of the {x}") for x in phrases)


#: Phrases that name a licence by themselves.
NAMES = (
    Licence("mit", "under the mit license"),
    Licence("apache-2", "apache license version 2"),
    Licence("cc-by-nc", "cc by nc"),
)
#: Further names, and the opening words of the licences' standard notices.
NOTICES = (
    *_gnu("gpl-3", "general", "3"),
    *_gnu("gpl-2", "general", "2"),
    *_gnu("gpl-1", "general", "1"),
    *_gnu("lgpl-3", "lesser general", "3"),
    *_gnu("lgpl-2.1", "lesser general", "2 1"),
    *_gnu("lgpl-2", "lesser general", "2 of"),
    *_gnu("lgpl-2", "lesser general", "2 or"),
    *_gnu("lgpl-2", "library general", "2"),
    *_gnu("agpl-3", "affero general", "3"),
    Licence("mpl-2", "mozilla public license v 2 0",
            "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Licence("mit", "permission is hereby granted free of charge",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Licence("bsd", "redistribution and use in source and binary forms",
            "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    Licence("isc", "permission to use copy modify and or distribute this software",
            "permission to use copy modify and or distribute this software for any purpose with or without fee"),
)
NO_PLACES = "array<struct<label:string,name:boolean,start:bigint,score:double>>"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))


def word_frequencies(docs: DataFrame, text_column: str = "text") -> dict[str, int]:
    """In how many documents each word of the key phrases occurs."""
    wanted = sorted({word for licence in NAMES + NOTICES for word in licence.words})
    found = F.explode(F.array_intersect(_words(text_column), F.array(*map(F.lit, wanted))))
    return dict.fromkeys(wanted, 0) | dict(docs.select(found.alias("word")).groupBy("word").count().collect())


def find_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licences``, the places of all licences in each text.

    A place has the ``label``, whether it is one of the plain ``name`` phrases, the ``start`` of the
    key phrase (in words, from 0) and a ``score`` up to 1, the share of the notice found around it.
    Null and empty texts have none. Columns of these names are replaced, all others pass through.
    """
    frequency = word_frequencies(docs, text_column)
    others = [name for name in docs.columns if name not in ("n_words", "licences")]
    rarest = {x: sorted(range(len(x.words)), key=lambda k, x=x: (frequency[x.words[k]], k))[:2] for x in NAMES + NOTICES}
    leads = sorted({x.words[places[0]] for x, places in rarest.items()})
    docs = docs.select(*others, _words(text_column).alias("_words"))
    every = F.sequence(F.lit(0), F.size("_words") - 1)
    docs = docs.withColumn("_leads", F.when(F.size("_words") > 0, F.filter(
        every, lambda at: F.get("_words", at).isin(*leads))))

    def places(licence: Licence) -> Column:
        first, second = rarest[licence]
        words, size = licence.words, len(licence.words)

        def stands(at: Column) -> Column:
            start = at - first
            return ((F.get("_words", at) == words[first]) & (start >= 0)
                    & (F.get("_words", start + second) == words[second])
                    & (F.slice("_words", F.greatest(start, F.lit(0)) + 1, size) == F.array(*map(F.lit, words))))

        def place(at: Column) -> Column:
            around = [F.when(F.get("_words", F.greatest(at - first + k, F.lit(-1))) == word, 1.0).otherwise(0.0)
                      for k, word in licence.notice_words.items()]
            return F.struct(F.lit(licence.label).alias("label"), F.lit(licence in NAMES).alias("name"),
                            (at - first).cast("long").alias("start"), (sum(around, F.lit(0.0)) / len(around)).alias("score"))

        return F.filter(F.transform(F.filter("_leads", stands), place), lambda x: x["score"] >= LEAST_SHARE)

    found = F.when(F.size("_leads") > 0, F.concat(*map(places, NAMES + NOTICES))).otherwise(F.array().cast(NO_PLACES))
    return docs.select(*others, F.size("_words").cast("long").alias("n_words"), found.alias("licences"))
