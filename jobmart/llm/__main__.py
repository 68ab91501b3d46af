"""Run one corpus job on a folder of tables, and show or store its result."""

import argparse
import inspect
from collections.abc import Sequence

from jobmart.llm.jobs import JOBS
from jobmart.session import get_session

# Job-specific CLI options, keyed by parameter name.
_OPTIONS = {
    "output_dir": {"help": "a new folder for the job's index or files"},
    "tokenizer_dir": {
        "help": "the folder of the tokenizer files; TOKENIZER_DIR by default"
    },
    "shards": {"help": "the number of shards", "type": int},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("jobmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the corpus tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for name in sorted(_OPTIONS.keys() & inspect.signature(job).parameters):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[name],
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result = job(get_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
