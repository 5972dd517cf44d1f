"""The network of people and organizations that documents name together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newswire.functions import list_tokens
from newswire.sources.scratch import stored

NAME = ["kind", "name"]
# Steps between two looks at the error; each look stores the state.
STEPS = 2
MAX_STEPS = 240


def named_in(gkg: DataFrame) -> DataFrame:
    """``document, kind, name``: every person and organization once per document that lists it."""
    def names(kind: str, column: str) -> Column:
        listed = F.coalesce(list_tokens(column), F.array().cast("array<string>"))
        return F.transform(listed, lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("name")))

    lists = [names("person", "persons"), names("organization", "organizations")]
    return (gkg.select(F.col("gkgrecordid").alias("document"), F.explode(F.concat(*lists)).alias("n"))
            .select("document", "n.*").distinct())


def key_players(gkg: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``kind, name, documents, links, score``: PageRank of each name among those it is named with.

    Names that the same documents list have equal neighbours and scores, so they form one team; equal documents are one row
    with a count.  A document that lists thousands of names found nowhere else thus costs one team.  Scores never need pairs:
    what a name receives from a document is the sum over all names there less its own part.
    """
    named = stored(named_in(gkg), "named")
    shared = named.join(named.groupBy("document").agg(F.count("*").alias("n")).where("n > 1").select("document"), "document", "left_semi")
    # Two hashes of the set of documents stand for the set.
    names = stored(shared.groupBy(*NAME).agg(F.struct(F.bit_xor(F.xxhash64("document")).alias("a"),
                                                      F.bit_xor(F.xxhash64(F.lit(1), "document")).alias("b")).alias("team")), "teams")
    documents = (shared.join(names, NAME).groupBy("document", "team").agg(F.count("*").alias("size"))
                 .groupBy("document").agg(F.sort_array(F.collect_list(F.struct("team", "size"))).alias("teams"))
                 .groupBy("teams").agg(F.count("*").alias("copies")).withColumn("document", F.monotonically_increasing_id()))
    documents = stored(documents, "documents")
    links = (documents.select("teams", F.explode("teams.team").alias("team")).select("team", F.explode("teams").alias("near"))
             .distinct().groupBy("team").agg((F.sum("near.size") - 1).alias("links")))
    scores = team_scores(documents, damping, tolerance)
    listed = named.groupBy(*NAME).agg(F.count("*").alias("documents"))
    return (names.join(links.join(scores, "team"), "team").join(listed, NAME)
            .select(*NAME, "documents", "links", "score"))


def team_scores(documents: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """``team, score``: the score of each name of a team, within ``tolerance`` of the exact one, relatively.

    The scores solve ``(1 - damping * P) score = (1 - damping) / N``.  The links have no direction, so all eigenvalues of
    ``P`` lie between -1 and 1 and Chebyshev steps halve the error each time.  ``reach``, a name's part of all link
    weights, is left unchanged by ``P``; a residual of at most ``c * reach`` bounds the error by ``c * reach / (1 - damping)``.
    """
    in_document = F.aggregate("teams", F.lit(0).cast("long"), lambda total, t: total + t["size"])
    members = stored(documents.withColumn("n", in_document).select("document", "copies", "n", F.explode("teams").alias("t"))
                     .select("document", "copies", "n", "t.*"), "members")
    teams = members.groupBy("team").agg(F.max("size").alias("size"), F.sum(F.col("copies") * (F.col("n") - 1)).alias("weight"))
    whole = teams.agg(F.sum("size").alias("names"), F.sum(F.col("size") * F.col("weight")).alias("weights")).first()
    if whole["names"] is None:
        return teams.select("team", F.lit(0.0).alias("score"))
    reach = F.col("weight") / whole["weights"]
    state = stored(teams.select("team", "weight", "size", reach.alias("score"),
                                ((1 - damping) * (F.lit(1.0 / whole["names"]) - reach)).alias("residual"))
                   .withColumns({"step": F.col("residual"), "rho": F.lit(damping)}), "scores")
    for done in range(STEPS, MAX_STEPS + 1, STEPS):
        for _ in range(STEPS):
            state = _chebyshev_step(state, members, damping)
        state = stored(state, "scores")
        error = state.agg((F.max(F.abs("residual") / reach) * F.max(F.try_divide(reach, F.abs("score"))) / (1 - damping)).alias("e")).first()["e"]
        if error <= tolerance:
            return state.select("team", "score")
    raise ArithmeticError(f"scores are still {error:.1e} off after {done} steps")


def _chebyshev_step(state: DataFrame, members: DataFrame, damping: float) -> DataFrame:
    """Move the scores by ``step`` and draw the next one from what is then left of the residual.

    ``rho`` is the same number in all rows; as a column it leaves the compiled code of every step the same.
    """
    sent = state.select("team", (F.col("step") / F.col("weight")).alias("sent"))
    at_document = members.join(sent, "team").groupBy("document").agg(F.sum(F.col("size") * F.col("sent")).alias("total"))
    received = (members.join(at_document, "document").groupBy("team")
                .agg(F.sum(F.col("copies") * F.col("total")).alias("received"), F.sum("copies").alias("documents")))
    passed = damping * (F.col("received") - F.col("documents") * F.col("step") / F.col("weight"))
    return (state.join(received, "team")
            .withColumns({"score": F.col("score") + F.col("step"), "residual": F.col("residual") - F.col("step") + passed,
                          "next": 1 / (2 / damping - F.col("rho"))})
            .select("team", "weight", "size", "score", "residual",
                    (F.col("next") * (F.col("rho") * F.col("step") + 2 / damping * F.col("residual"))).alias("step"),
                    F.col("next").alias("rho")))
