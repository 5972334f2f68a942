"""Command line: ``python -m keyline <job> <input> <output> [options]``."""

from __future__ import annotations

import argparse
import json

from keyline.plans import jobs
from keyline.session import build_session
from keyline.streaming import jobs as stream_jobs

JOBS = {
    "word-count": jobs.word_count_job,
    "distinct-lines": jobs.distinct_lines_job,
    "traffic-totals": jobs.traffic_totals_job,
    "traffic-routed": jobs.traffic_routed_job,
    "max-value": jobs.max_value_job,
    "sorted-pairs": jobs.sorted_pairs_job,
    "factory-address": jobs.factory_address_job,
    "grandparents": jobs.grandparents_job,
    "sequence-write": jobs.sequence_write_job,
    "sequence-read": jobs.sequence_read_job,
    "file-inventory": jobs.file_inventory_job,
    "file-load": jobs.file_load_job,
    "folder-sizes": jobs.folder_sizes_job,
    "duplicate-files": jobs.duplicate_files_job,
    "file-pack": jobs.file_pack_job,
    "listed-terms": jobs.listed_terms_job,
    "size-summaries": jobs.size_summaries_job,
    "size-quantiles": jobs.size_quantiles_job,
}

# Streaming jobs take a landing folder, a result table and a checkpoint folder.
STREAM_JOBS = {
    "word-count-stream": stream_jobs.word_count_stream_job,
    "hello-counter-stream": stream_jobs.hello_counter_stream_job,
    "max-value-stream": stream_jobs.max_value_stream_job,
    "traffic-totals-stream": stream_jobs.traffic_totals_stream_job,
    "hourly-totals-stream": stream_jobs.hourly_totals_stream_job,
    "distinct-lines-stream": stream_jobs.distinct_lines_stream_job,
    "grandparents-stream": stream_jobs.grandparents_stream_job,
    "file-ingest-stream": stream_jobs.file_ingest_stream_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyline", description=__doc__)
    parser.add_argument("job", choices=sorted([*JOBS, *STREAM_JOBS, "traffic-merge", "file-ingest"]))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("checkpoint", nargs="?", help="checkpoint folder of a streaming job")
    parser.add_argument("--keep-running", metavar="INTERVAL",
                        help="streaming jobs: keep running with this trigger interval")
    parser.add_argument("--input-format", choices=["text", "parquet"])
    parser.add_argument("--recursive", action="store_true", help="read input folders recursively")
    parser.add_argument("--gzip", action="store_true", help="compress word-count output")
    parser.add_argument("--counter", help="also count input lines containing this term")
    parser.add_argument("--separator", help="word separator (one character)")
    parser.add_argument("--parallelism", type=int, help="writing tasks of traffic-routed")
    parser.add_argument("--dialect", choices=["whitespace", "tab"], help="grandparents input")
    parser.add_argument("--terms", help="file or folder of the terms that listed-terms looks for")
    parser.add_argument("--target-bytes", type=int, help="size of the files that file-pack writes")
    args = parser.parse_args(argv)

    options = {}
    if args.input_format:
        options["input_format"] = args.input_format
    if args.recursive:
        options["recursive"] = True
    if args.gzip:
        options["compression"] = "gzip"
    if args.counter:
        options["counter_term"] = args.counter
    if args.separator:
        options["sep"] = args.separator
    if args.parallelism:
        options["parallelism"] = args.parallelism
    if args.terms:
        options["terms"] = args.terms
    if args.target_bytes:
        options["target_bytes"] = args.target_bytes
    if args.dialect:
        options["dialect"] = args.dialect
    spark = build_session()
    if args.job == "file-ingest":
        from keyline.streaming.ingest import TreeIngest

        print(json.dumps({"added": TreeIngest(spark, args.input, args.output).run_once()}))
        return
    if args.job == "traffic-merge":
        merged = stream_jobs.traffic_merge_job(spark, args.input, args.output)
        print(json.dumps({"merged": merged}))
        return
    if args.job in STREAM_JOBS:
        if not args.checkpoint:
            parser.error("streaming jobs need a checkpoint folder")
        stream_options = {k: v for k, v in options.items() if k == "input_format"}
        if args.keep_running:
            stream_options.update(once=False, interval=args.keep_running)
        query = STREAM_JOBS[args.job](spark, args.input, args.output, args.checkpoint, **stream_options)
        if args.keep_running:
            query.awaitTermination()
        return
    result = JOBS[args.job](spark, args.input, args.output, **options)
    if result:
        print(json.dumps({"Sensitive words": result}))


if __name__ == "__main__":
    main()
