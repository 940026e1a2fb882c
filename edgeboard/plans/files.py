"""File-to-file scoring: CSV logs and board in, one ranked CSV folder out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeboard.plans.scoring import PropScorer
from edgeboard.settings import BoostedTrees, Form, PoissonRates, PropModel
from edgeboard.sources.csv_files import read_csv, read_named_csv, write_csv
from edgeboard.sources.tables import GAME_LOG_SCHEMA, PROP_BOARD_SCHEMA

#: Model kinds by the names that the command line takes; both last ones mean boosted trees.
MODELS = {"poisson": PoissonRates, "gbt": BoostedTrees, "xgboost": BoostedTrees}


def score_files(
    spark: SparkSession,
    game_logs_path: str,
    prop_board_path: str,
    output_path: str,
    target: str = "points",
    market: str | None = None,
    model_type: str = "poisson",
    game_log_schema: str = GAME_LOG_SCHEMA,
    prop_board_schema: str = PROP_BOARD_SCHEMA,
    tie_break: tuple[str, ...] | None = None,
) -> DataFrame:
    """Fit on the logs file, price the board file and write the ranked board.

    Files need only the required columns. ``tie_break`` names the columns that
    order a player's games of one date, by default the game and record ids; name
    others for logs without ids, or ties fall in any order.
    Returns the written CSV read back with the scored board's column types.
    """
    settings = PropModel(target, label=market, form=Form(tie_break=tie_break), fit=MODELS[model_type]())
    logs = read_named_csv(spark, game_logs_path, game_log_schema)
    board = read_named_csv(spark, prop_board_path, prop_board_schema)
    scored = PropScorer(settings).fit(logs).score_ranked(board)
    write_csv(scored, output_path, order_by="edge_rank")
    return read_csv(spark, output_path, scored.schema.simpleString()[len("struct<"):-1].replace(":", " "))


def main(argv: list[str] | None = None) -> None:
    """``spark-submit -m``-style entry: score two CSV files into a CSV folder."""
    import argparse

    from pyspark.sql import SparkSession

    parser = argparse.ArgumentParser(description="Price a prop board from game logs (CSV in, CSV out).")
    parser.add_argument("--game-logs", required=True)
    parser.add_argument("--prop-board", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--target", default="points")
    parser.add_argument("--market", default=None)
    parser.add_argument("--model-type", default="poisson", choices=sorted(MODELS))
    parser.add_argument("--tie-break", nargs="+", default=None, metavar="COLUMN", help="columns that order a player's games of one date")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("edgeboard-score-files").getOrCreate()
    score_files(spark, args.game_logs, args.prop_board, args.output, args.target, args.market, args.model_type,
                tie_break=args.tie_break and tuple(args.tie_break))


if __name__ == "__main__":
    main()
