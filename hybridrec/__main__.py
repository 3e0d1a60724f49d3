"""Command line: import CSV files, train, recommend for a list of users, precompute lists, or look them up.

    python -m hybridrec import --ratings CSV --catalog CSV --output DIR
    python -m hybridrec train --tables DIR --output MODEL
    python -m hybridrec recommend --tables DIR --model MODEL --output OUT 1 2 3
    python -m hybridrec precompute --tables DIR --model MODEL --output LISTS
    python -m hybridrec lookup --tables DIR --lists LISTS --output OUT 1 2 3

``recommend`` and ``precompute`` score with the factor tables in MODEL, by default
those next to the ratings; ``lookup`` reads only stored lists.  Answers are CSV (one header row in all: collaborative rows, then content rows).  User ids are typed as on a request: unknown or malformed
ids are skipped.
"""

from __future__ import annotations

import argparse
import datetime

from pyspark.sql import SparkSession

from hybridrec.operators import hybrid
from hybridrec.plans.content_jobs import nearest_items
from hybridrec.plans.csv_jobs import import_csv
from hybridrec.plans.model_jobs import save_final_model, stored_model
from hybridrec.schemas import REC_REQUESTS
from hybridrec.session import build_session
from hybridrec.sources import csv_files, stored_lists
from hybridrec.sources.tables import read_table


def _request(spark: SparkSession, users: list[str]):
    now = datetime.datetime.now(datetime.timezone.utc)
    return spark.createDataFrame([(1, pos, ref, now) for pos, ref in enumerate(users, 1)], REC_REQUESTS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hybridrec")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("import")
    p.add_argument("--ratings", required=True, help="CSV file or folder: user, item, rating, time")
    p.add_argument("--catalog", required=True, help="CSV file or folder: item, title, genres")
    p.add_argument("--output", required=True)
    p = sub.add_parser("train")
    p.add_argument("--tables", required=True, help="folder with <table>.parquet")
    p.add_argument("--output", required=True)
    p.add_argument("--threshold", type=int, default=200)
    for name in ("recommend", "precompute", "lookup"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder with <table>.parquet")
        p.add_argument("--output", required=True)
        p.add_argument("-n", type=int, default=10 if name == "precompute" else 5)
        p.add_argument("--threshold", type=int, default=200)
        if name == "lookup":
            p.add_argument("--lists", required=True, help="stored lists written by precompute")
        else:
            p.add_argument("--model", help="folder with the factor tables")
        if name != "precompute":
            p.add_argument("users", nargs="+")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "import":
        import_csv(spark, args.ratings, args.catalog, args.output)
        return
    if args.command == "train":
        save_final_model(read_table(spark, args.tables, "ratings"), args.output, args.threshold)
        return
    if args.command != "lookup":
        ratings, movies = (read_table(spark, args.tables, name) for name in ("ratings", "movies"))
        model, neighbors = stored_model(spark, args.model or args.tables), nearest_items(spark, movies)
    if args.command == "precompute":
        lists = hybrid.precompute_recommendations(ratings, movies, model, args.n, args.threshold, neighbors)
        stored_lists.write_stored_lists(lists, args.output)
        return
    request = _request(spark, args.users)
    if args.command == "recommend":
        recs = hybrid.recommend_on_request(request, ratings, movies, model, args.n, args.threshold, neighbors)
    else:
        recs = hybrid.lookup_recommendations(stored_lists.read_stored_lists(spark, args.lists), request, args.n)
    csv_files.write_recommendations_csv(recs, args.output)


if __name__ == "__main__":
    main()
