"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kerbside.errors import KerbsideError, StorageError
from kerbside.llm import (
    decontamination,
    domains,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    sharding,
    simhash,
    token_counts,
    transcripts,
)
from kerbside.session import build_session
from kerbside.sources.files import Files

Command = Callable[[DataFrame, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if Files(spark, args.output).exists(args.output):
            raise StorageError(f"{args.output} exists already")
        args.command(spark.read.parquet(args.input), args)
    except (KerbsideError, AnalysisException) as error:
        print(f"kerbside.llm: {error}", file=sys.stderr)
        return 1
    return 0


def extract_text(pages: DataFrame, args: argparse.Namespace) -> None:
    """Replace the html of each page by the text of its article."""
    html_extraction.extract_main_text(pages).write.parquet(args.output)


def format_chats(logs: DataFrame, args: argparse.Namespace) -> None:
    """Recover the turns of each transcript, and render them as ChatML."""
    model = transcripts.fit_transcript_model(
        logs.sparkSession.read.parquet(args.labelled)
    )
    transcripts.render_turns(transcripts.parse_transcripts(logs, model)).write.parquet(
        args.output
    )


def identify_languages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Add each document's predicted language and its score."""
    labelled = docs.sparkSession.read.parquet(args.labelled or args.input)
    model = language_id.fit_language_model(labelled)
    language_id.identify_languages(docs, model).write.parquet(args.output)


def drop_near_duplicates(docs: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document of each group of close SimHash fingerprints."""
    kept = simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance)
    kept.write.parquet(args.output)


def drop_repeated_lines(docs: DataFrame, args: argparse.Namespace) -> None:
    """Leave each line only in the first document that holds it."""
    line_dedup.drop_repeated_lines(docs, args.min_length).write.parquet(args.output)


def decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Cut out the passages that documents share with a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    limits = decontamination.Limits(span_words=args.span_words)
    decontamination.decontaminate(docs, benchmark, limits).write.parquet(args.output)


def mix(docs: DataFrame, args: argparse.Namespace) -> None:
    """Sample and repeat documents so that their domains have the given weights."""
    model = domains.fit_domain_model(docs, docs.sparkSession.read.parquet(args.labels))
    recipe = mixing.Recipe(dict(args.weight), args.budget, args.max_rate)
    mixing.resample(docs, mixing.fit_mixture(docs, model, recipe)).write.parquet(
        args.output
    )


def count_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Count each document's bytes and tokens."""
    tokenizer = token_counts.load_tokenizer(args.tokenizer)
    token_counts.count_tokens(docs, tokenizer).write.parquet(args.output)


def reshard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write shards of equal bytes, with the fewest bytes away from their old shard."""
    plan = sharding.plan_resharding(docs, args.old_shard, sharding.Target(args.shards))
    sharding.write_shards(docs, plan, args.output)


def index_vectors(vectors: DataFrame, args: argparse.Namespace) -> None:
    """Store embeddings in learned partitions, for later searches."""
    neighbours.save_index(neighbours.build_index(vectors, args.neighbours), args.output)


def search_vectors(queries: DataFrame, args: argparse.Namespace) -> None:
    """Find each embedding's nearest neighbours in a stored index."""
    index = neighbours.load_index(queries.sparkSession, args.index)
    neighbours.search(index, queries).write.parquet(args.output)


def _weight(text: str) -> tuple[str, float]:
    domain, weight = text.rsplit("=", 1)
    return domain, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m kerbside.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def options_of(command: Command) -> Callable[..., argparse.Action]:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        own.add_argument("input", help="a Parquet file or folder")
        own.add_argument("output", help="a folder that does not exist yet")
        return own.add_argument

    options_of(extract_text)

    option = options_of(format_chats)
    option("--labelled", required=True, help="a table of transcript and openings")

    option = options_of(identify_languages)
    option("--labelled", help="a table of text and lang; by default the input")

    option = options_of(drop_near_duplicates)
    option("--shingle-words", type=int, default=3)
    option("--max-distance", type=int, default=3, help="in bits")

    option = options_of(drop_repeated_lines)
    option("--min-length", type=int, default=10, help="shorter lines always stay")

    option = options_of(decontaminate)
    option("--benchmark", required=True, help="a table of item_id and text")
    option("--span-words", type=int, default=decontamination.Limits.span_words)

    option = options_of(mix)
    option("--labels", required=True, help="a table of doc_id and domain")
    option(
        "--weight",
        required=True,
        action="append",
        type=_weight,
        metavar="DOMAIN=WEIGHT",
    )
    option(
        "--budget",
        type=float,
        default=mixing.Recipe.budget,
        help="times the input's tokens",
    )
    option(
        "--max-rate",
        type=float,
        default=mixing.Recipe.max_rate,
        help="copies of a document",
    )

    option = options_of(count_tokens)
    option(
        "--tokenizer",
        required=True,
        help="a .json, .model or .tiktoken vocabulary file",
    )

    option = options_of(reshard)
    option("--shards", required=True, type=int)
    option(
        "--old-shard",
        default="shard",
        help="the column or SQL expression of the old shard",
    )

    option = options_of(index_vectors)
    option("--neighbours", type=int, default=20)

    option = options_of(search_vectors)
    option("--index", required=True, help="the output of index-vectors")
    return parser
