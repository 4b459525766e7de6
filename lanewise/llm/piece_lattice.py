"""Cutting words into pieces with joins and array functions alone."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from lanewise.llm.columns import bind_once
from lanewise.llm.piece_model import PieceModel

# So many last characters decide how far back a piece that ends at a position can start.
SUFFIX_CHARS = 4


def with_piece_ids(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` to distinct rows with a non-empty ``word``.

    Every substring short enough to be a piece is joined with the piece table. The matches are the
    edges of the word's lattice, over which a Viterbi pass is folded. Rows that are partitioned by
    word are not shuffled again.
    """
    pieces = words.sparkSession.createDataFrame(model.pieces)
    # A character without a piece is an edge too. Its id is minus its position.
    edges = (
        _explode_substrings(words, model)
        .join(broadcast(pieces), "piece", "left")
        .filter(col("id").isNotNull() | (col("length") == 1))
        .withColumn("id", coalesce("id", -col("end")))
    )
    if not model.is_bpe:
        edges = edges.fillna({"score": model.unknown_score})
    # Built ahead of the grouping, an edge is made by generated code and copied as one block.
    edge = struct("end", "length", *pieces.drop("piece").columns).alias("edge")
    lattices = (
        edges.select(*words.columns, edge)
        .groupBy(*words.columns)
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )
    path = _best_path(col("edges"), model.is_bpe)
    ids = bind_once(
        path["id"], lambda ids: _apply_byte_fallback(ids, col("word"), model)
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def _explode_substrings(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``(end, length, piece)`` for each substring no longer than a piece with its ending."""
    reaches = {
        piece[-SUFFIX_CHARS:]: len(piece)
        for piece in sorted(model.pieces["piece"].to_pylist(), key=len)
        if len(piece) >= SUFFIX_CHARS
    }
    columns = [
        pa.array(list(reaches), pa.string()),
        pa.array(reaches.values(), pa.int32()),
    ]
    endings = words.sparkSession.createDataFrame(pa.table(columns, ["ending", "reach"]))
    end, length = col("end"), col("length")
    ending = substr("word", end - SUFFIX_CHARS + 1, lit(SUFFIX_CHARS))
    longest = least(end, coalesce("reach", lit(SUFFIX_CHARS - 1)))
    return (
        words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn("ending", when(end >= SUFFIX_CHARS, ending))
        .join(broadcast(endings), "ending", "left")
        .select(*words.columns, end, explode(sequence(lit(1), longest)).alias("length"))
        .withColumn("piece", substr("word", end - length + 1, length))
    )


def _best_path(edges: Column, is_bpe: bool) -> Column:
    """The best path through edges that are sorted by end and length.

    The forward fold keeps the best last edge of each position, the latest position first. The edge
    of one character opens a position, and each longer one may take it over: by a higher total
    score, or for BPE if its merge takes place. The backward fold then follows those edges from the
    word's end.
    """

    def reached(edge: Column, origin: Column) -> Column:
        total = coalesce(origin["score"], lit(0.0)) + edge["score"]
        return edge if is_bpe else edge.withField("score", total)

    def merges(best: Column, edge: Column) -> Column:
        left_state = best[edge["right_length"]]["state"]
        return (
            (best[0]["length"] == edge["right_length"])
            & (left_state >= edge["after_from"])
            & (left_state <= edge["after_to"])
        )

    def forward(best: Column, edge: Column) -> Column:
        rival = reached(edge, get(best, edge["length"]))
        wins = merges(best, edge) if is_bpe else rival["score"] >= best[0]["score"]
        return (
            when(edge["length"] == 1, array_prepend(best, reached(edge, get(best, 0))))
            .when(wins, array_prepend(F.slice(best, 2, size(best)), rival))
            .otherwise(best)
        )

    def backward(path: Column, edge: Column) -> Column:
        leads_on = edge["end"] == path[0]["end"] - path[0]["length"]
        return when(leads_on, array_prepend(path, edge)).otherwise(path)

    def trace(best: Column) -> Column:
        return aggregate(best, F.slice(best, 1, 1), backward)

    return aggregate(edges, F.slice(edges, 1, 0), forward, trace)


def _apply_byte_fallback(ids: Column, word: Column, model: PieceModel) -> Column:
    """Replace each character without a piece by the ids of its UTF-8 bytes."""
    byte_ids = lit(np.array(model.byte_ids, np.int32))

    def spell(piece_id: Column) -> Column:
        character = substr(word, -piece_id, lit(1))
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        spelled = transform(
            hex_bytes, lambda byte: byte_ids[conv(byte, 16, 10).cast("int")]
        )
        return when(piece_id < 0, spelled).otherwise(array(piece_id))

    return when(array_min(ids) < 0, flatten(transform(ids, spell))).otherwise(ids)
