"""Command-line entry point, for ``spark-submit`` or ``python -m sparkfold.cli``.

Examples::

    python -m sparkfold.cli similar-items /data/tables 50 --min-pairs 50
    python -m sparkfold.cli recommend /data/tables 1 2 3
    python -m sparkfold.cli run word_count_ranked /data/tables --out /data/reports/words
    python -m sparkfold.cli run people_overview /data/tables --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sparkfold.plans import graph, logs, messages, ml, people, purchases, ratings, streams, text, weather

JOB_MODULES = [logs, messages, streams, graph, ratings, text, people, purchases, weather, ml]


def jobs() -> dict:
    """Every public job of the plan modules: functions whose first two parameters are (spark, folder)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _emit(df, out: str | None, show: int) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sparkfold")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    sim = sub.add_parser("similar-items", help="items most similar to one item")
    sim.add_argument("folder")
    sim.add_argument("item", type=int)
    sim.add_argument("--min-score", type=float, default=0.97)
    sim.add_argument("--min-pairs", type=int, default=50)
    sim.add_argument("-k", type=int, default=10)
    sim.add_argument("--out")

    rec = sub.add_parser("recommend", help="top titles for users from a factorisation")
    rec.add_argument("folder")
    rec.add_argument("users", type=int, nargs="+")
    rec.add_argument("-k", type=int, default=10)
    rec.add_argument("--out")

    run = sub.add_parser("run", help="run any job by name")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("folder")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    from sparkfold.session import build_session
    spark = build_session(master=args.master)
    if args.command == "similar-items":
        df = ratings.similar_items(spark, args.folder, args.item, args.min_score, args.min_pairs, args.k)
        _emit(df.orderBy("rank"), args.out, args.k)
    elif args.command == "recommend":
        df = ratings.als_recommendations(spark, args.folder, args.users, args.k)
        _emit(df.orderBy("user_id", "rank"), args.out, args.k * len(args.users))
    else:
        fn = jobs()[args.job]
        kwargs = {"show": True} if "show" in inspect.signature(fn).parameters else {}
        _emit(fn(spark, args.folder, **kwargs), args.out, args.show)
    return 0


if __name__ == "__main__":
    sys.exit(main())
