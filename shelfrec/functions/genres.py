"""Crowd genre votes and the dominant genre of a book."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten genre fields of a genre-vote struct, in field order; ties between
# equal vote counts go to the earliest genre in this list.
GENRES = (
    "children",
    "comics",
    "fantasy",
    "fiction",
    "history",
    "mystery",
    "nonfiction",
    "poetry",
    "romance",
    "young_adult",
)

NO_GENRE = "none"


def dominant_genre(votes: dict[str, Column] | Column, genres=GENRES) -> Column:
    """Name of the genre with the most votes.

    A null count is read as 0, so a null can beat a negative count; ties go to
    the earliest genre; when every count is null the result is ``'none'``.
    ``votes`` is either a struct column or a mapping from genre to column.
    """
    if isinstance(votes, Column):
        counts = {g: votes.getField(g) for g in genres}
    else:
        counts = dict(votes)
    filled = {g: F.coalesce(counts[g], F.lit(0)) for g in genres}
    best = F.greatest(*filled.values())
    pick = reduce(
        lambda acc, g: acc.when(filled[g] == best, F.lit(g)),
        genres[1:],
        F.when(filled[genres[0]] == best, F.lit(genres[0])),
    )
    all_null = F.coalesce(*counts.values()).isNull()
    return F.when(all_null, F.lit(NO_GENRE)).otherwise(pick)
