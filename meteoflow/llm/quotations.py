"""Reply structure of conversations from quoted passages, with Spark SQL expressions alone.

Replies often repeat what they answer, behind one or more '>' signs. Each quoted passage is normalised, hashed
as a whole and linked to the latest earlier message that holds it. The quotes then go, and the messages keep
their order of reply.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTED = r"^(?=[ \t]*>)[ \t>]*"
#: Outweighs the length of any line.
WHOLE = 2**31 - 1


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"[\s\x{A0}]+", " ")))


def parse_lines(text: Column) -> Column:
    """Every line with its quote level (0: the author's own), content and hash; blank lines have a null hash."""

    def parsed(line: Column) -> Column:
        signs = F.regexp_extract(line, QUOTED, 0)
        content = F.regexp_replace(line, QUOTED, "")
        level = F.length(signs) - F.length(F.replace(signs, F.lit(">")))
        return F.struct(level.alias("level"), content.alias("content"), F.when(_normal(content) != "", F.xxhash64(_normal(content), F.length(_normal(content)))).alias("hash"))

    return F.transform(F.split(text, "\r?\n", -1), parsed)


def _passages(lines: Column) -> Column:
    """The quoted passages: neighbouring lines of level 1, without blank ones and deeper quotes. Own lines part them."""
    own = F.filter(F.transform(lines, lambda x, i: F.when(x["level"] == 0, i)), lambda i: i.isNotNull())
    starts, ends = F.concat(F.array(F.lit(0)), F.transform(own, lambda i: i + 1)), F.concat(own, F.array(F.size(lines)))
    found = F.zip_with(starts, ends, lambda a, b: F.filter(F.slice(lines, a + 1, b - a), lambda x: (x["level"] == 1) & x["hash"].isNotNull()))
    return F.filter(found, lambda p: F.size(p) > 0)


def _key(hashes: Column) -> Column:
    return F.when(F.size(hashes) == 1, F.get(hashes, F.lit(0))).otherwise(F.xxhash64(hashes))


def _links(rows: DataFrame) -> DataFrame:
    """conv_id, turn and reply_to of every message that quotes an earlier one."""
    own = F.transform(F.filter("lines", lambda x: (x["level"] == 0) & x["hash"].isNotNull()), lambda x: x["hash"])
    rows = rows.where("conv_id is not null and turn is not null").select("conv_id", "turn", own.alias("own"), _passages(F.col("lines")).alias("passages"))
    passages = rows.select("conv_id", "turn", F.explode("passages").alias("lines")).withColumn("hashes", F.transform("lines", lambda x: x["hash"]))
    # A passage can be any run of a message's lines. Only runs that begin with the first two lines of a passage, and are as long, are hashed.
    wanted = passages.where(F.size("hashes") > 1).groupBy("conv_id", F.get("hashes", F.lit(0)).alias("first"), F.get("hashes", F.lit(1)).alias("second")).agg(F.collect_set(F.size("hashes")).alias("sizes"))
    pairs = F.zip_with("own", F.slice("own", 2, F.size("own")), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    places = rows.select("conv_id", "turn", F.posexplode(pairs).alias("at", "pair")).select("conv_id", "turn", "at", "pair.first", "pair.second")
    places = places.join(wanted, ["conv_id", "first", "second"]).groupBy("conv_id", "turn").agg(F.collect_list(F.struct("at", "sizes")).alias("places"))
    runs = F.flatten(F.transform("places", lambda p: F.transform(p["sizes"], lambda n: _key(F.slice("own", p["at"] + 1, n)))))
    said = rows.select("conv_id", "turn", F.explode("own").alias("hash")).union(rows.join(places, ["conv_id", "turn"]).select("conv_id", "turn", F.explode(F.array_distinct(runs)))).distinct()
    # Each passage is looked up as a whole and, in case it was cut or changed, line by line.
    whole = F.struct(_key(F.col("hashes")).alias("hash"), F.lit(WHOLE).alias("weight"))
    pieces = F.concat(F.array(whole), F.transform("lines", lambda x: F.struct(x["hash"].alias("hash"), F.length(x["content"]).alias("weight"))))
    quoted = passages.select("conv_id", "turn", _key(F.col("hashes")).alias("passage"), F.explode(pieces).alias("piece")).select("conv_id", "turn", "passage", "piece.hash", "piece.weight")
    before = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    both = quoted.unionByName(said.withColumn("source", F.col("turn")), allowMissingColumns=True).withColumn("source", F.max("source").over(before))
    best = both.where("passage is not null and source is not null").groupBy("conv_id", "turn", "passage").agg(F.max(F.struct("weight", "source")).alias("best"))
    return best.groupBy("conv_id", "turn").agg(F.max("best.source").alias("reply_to"))


def reply_order(messages: DataFrame) -> DataFrame:
    """Links messages to those they quote and removes the quotes.

    Takes conv_id, turn, role and text. Returns one row per message: conv_id, turn, role, text (own lines
    alone), quotes (most nested level), reply_to (the turn answered), thread (the turn that began the chain of
    replies) and depth (steps from there). Ordered by conv_id, thread, turn, every reply follows what it
    answers. A message answers the latest earlier one that its outermost quotes come from. A quoted passage
    comes from the latest earlier message that holds all its lines in a row; if none does, from the latest
    that holds the longest of its lines that can be found. Quotes that match no earlier message of the
    conversation are removed and link nothing; a message without a link begins a thread. Null texts stay null.
    Rows without conv_id or turn begin threads of their own. Repeated rows are each returned. Other columns are
    left out. An empty table gives an empty result.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", parse_lines(F.col("text").cast("string")).alias("lines"))
    # Every link points back. Each round doubles the steps taken; messages that reach the start of their thread leave the loop.
    links = _links(rows).checkpoint()
    open_paths, ended = links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")), []
    while True:
        known = reduce(lambda x, y: x.unionByName(y), ended, open_paths)
        ahead = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        joined = open_paths.join(ahead, ["conv_id", "thread"], "left")
        paths = joined.select("conv_id", "turn", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ended.append(paths.where("not moved").drop("moved"))
        open_paths = paths.where("moved").drop("moved")
        if open_paths.isEmpty():
            break
    found = links.join(reduce(lambda x, y: x.unionByName(y), ended), ["conv_id", "turn"])
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["content"]), "\n")
    nested = F.array_max(F.transform("lines", lambda x: x["level"]))
    return rows.join(found, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", F.trim(own, F.lit("\n")).alias("text"), F.coalesce(nested, F.lit(0)).alias("quotes"),
        "reply_to", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
