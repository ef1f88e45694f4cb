"""Command-line interface. Run ``python -m strayscope <command> --help`` to list a command's options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strayscope import plans
from strayscope.jobs.csv_runs import cluster_csv_points, detect_csv_outliers
from strayscope.jobs.delivery import Delivery, write_result
from strayscope.jobs.model import fit_table, score_table
from strayscope.operators.bisecting import bisect_centroids
from strayscope.operators.kmeans import FULL_FIT, QUICK_FIT
from strayscope.operators.linkage import single_link
from strayscope.session import build_session
from strayscope.settings import N_MACRO_CLUSTERS, N_MICRO_CLUSTERS, N_STDEV, SEED, XY
from strayscope.sources.stored import StoredTable

_OPTIONS = {
    "--input": {
        "dest": "input_dir",
        "required": True,
        "help": "file or folder to read",
    },
    "--output": {
        "dest": "output_dir",
        "required": True,
        "help": "folder for the result tables",
    },
    "--model": {
        "dest": "model_dir",
        "required": True,
        "help": "folder of the saved model",
    },
    "--data": {
        "dest": "data_dir",
        "required": True,
        "help": "folder of the named input tables",
    },
    "--features": {
        "nargs": "+",
        "default": XY,
        "help": "numeric columns (default: x y)",
    },
    "--k": {
        "type": int,
        "default": N_MICRO_CLUSTERS,
        "help": "number of micro-clusters (default: %(default)s)",
    },
    "--n-groups": {
        "type": int,
        "default": N_MACRO_CLUSTERS,
        "help": "number of groups (default: %(default)s)",
    },
    "--n-stdev": {
        "type": float,
        "default": N_STDEV,
        "help": "deviations that make an outlier (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "seed of the random start (default: %(default)s)",
    },
    "--format": {
        "dest": "file_format",
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "output format",
    },
    "--quick": {
        "dest": "stop",
        "action": "store_const",
        "const": QUICK_FIT,
        "default": FULL_FIT,
        "help": "end k-means once at most 2%% of the labels change, instead of at convergence or after 20 rounds",
    },
    "--bisecting": {
        "dest": "merge",
        "action": "store_const",
        "const": bisect_centroids,
        "default": single_link,
        "help": "split the centroids top-down instead of merging them by single linkage",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strayscope").setLevel(logging.INFO)
    try:
        job(build_session(), **args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries, keyed by function name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in ("inputs", "sql_parts"):
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            funcs = inspect.getmembers(module, inspect.isfunction)
            queries |= {
                name: f
                for name, f in funcs
                if f.__module__ == module.__name__ and not name.startswith("_")
            }
    return queries


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str, file_format: str
) -> Delivery:
    """Run a built-in query and write its output to ``<output_dir>/result``.

    Stateful queries persist their state to ``<output_dir>/state`` and resume from it when rerun.
    """
    start_time = time.monotonic()
    query = named_queries()[name]
    is_stateful = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, data_dir, output_dir=f"{output_dir}/state")
        if is_stateful
        else query(spark, data_dir)
    )
    return write_result(
        result_df, StoredTable(spark, f"{output_dir}/result", file_format), start_time
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strayscope", description="Cluster numeric tables and find their outliers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, summary: str, options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    fit_opts = "--input --k --seed --quick"
    csv_opts = f"{fit_opts} --output --format"
    add_command(
        "detect",
        detect_csv_outliers,
        "flag the outliers in CSV points",
        f"{csv_opts} --n-stdev",
    )
    add_command(
        "cluster",
        cluster_csv_points,
        "find the shapes in CSV points",
        f"{csv_opts} --n-groups --bisecting",
    )
    add_command(
        "fit",
        fit_table,
        "fit a model to a Parquet table",
        f"{fit_opts} --model --features --n-stdev",
    )
    add_command(
        "score",
        score_table,
        "score a Parquet table with a saved model",
        "--input --model --output --format",
    )
    query_cmd = add_command(
        "query",
        run_query,
        "run a ready-made query on a data folder",
        "--data --output --format",
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser
