"""Run one named report or job from the command line.

    spark-submit --py-files textsentiment.zip -m textsentiment \\
        train_ngram_all_rows /data/tables --output /data/reports/train_ngram_all_rows

or, locally, ``python -m textsentiment <name> <tables_dir> [--output PATH] [--show N]``.
The name is any report of ``textsentiment.plans`` (see the README). With ``--output``
the result is written as Parquet, overwriting PATH; otherwise the first rows are shown.

``python -m textsentiment score-csv <csv_paths> <model_path> <out_dir>`` scores comment CSV
files with a saved model.
"""

from __future__ import annotations

import argparse
import sys

from textsentiment.plans import cleaning, corpus, features, ingestion, scoring, training

REPORTS = {
    cleaning: """clean_light_posts clean_full_comments clean_social_posts strip_mentions
        strip_urls lowercase_texts strip_punct_digits squeeze_whitespace null_to_empty""",
    corpus: """load_labelled_corpus quarantine_bad_labels add_row_id preview_posts label_index
        split_labelled_posts tokenize_posts post_ngrams top_terms_by_label
        conflicting_label_posts prolific_authors""",
    features: """ngram_vocabulary count_vectorize_posts ngram_idf_weights ngram_tfidf_features
        hashed_term_counts hashed_tfidf_features hashed_slot_collisions approx_distinct_grams
        approx_top_grams""",
    training: """train_hashed_baseline baseline_validation_predictions baseline_lr_coefficients
        train_ngram_holdout train_ngram_all_rows tune_ngram_classifier ngram_lr_coefficients
        predict_holdout_posts
        holdout_correct_rows holdout_confusion_counts holdout_roc_auc approx_roc_auc_binned
        compare_baseline_and_ngram model_save_load_roundtrip""",
    scoring: """score_comment_files export_predictions_csv comment_file_mean_sentiment
        top_positive_comments sentiment_by_request sentiment_by_video daily_sentiment_trend
        vocabulary_coverage sentiment_drift comment_scoring_accuracy
        reply_sentiment_by_video model_drift_by_request drift_since_last_training
        score_exported_comments
        explain_request_sentiment""",
    ingestion: """extract_search_payload_texts extract_thread_payload_texts
        ingest_search_comments ingest_thread_comments ingest_all_platforms validate_payloads
        response_next_tokens request_fetch_summary comment_length_quantiles export_comments_csv
        export_comments_by_request""",
}


def find_report(name: str):
    """The report function called ``name``."""
    for module, names in REPORTS.items():
        if name in names.split():
            return getattr(module, name)
    raise SystemExit(f"unknown report: {name}")


def score_files(argv: list[str]) -> int:
    """Score comment CSV files with a saved model."""
    parser = argparse.ArgumentParser(prog="textsentiment score-csv", description=score_files.__doc__)
    parser.add_argument("csv_paths", help="files with columns index, text and target, or a folder of them")
    parser.add_argument("model_path", help="folder of a saved model")
    parser.add_argument("out_dir", help="new folder for the results, one folder per file")
    args = parser.parse_args(argv)

    from textsentiment.session import recommended_session

    scoring.score_comment_csv_files(recommended_session(), args.csv_paths, args.model_path,
                                    args.out_dir)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["score-csv"]:
        return score_files(argv[1:])
    parser = argparse.ArgumentParser(prog="textsentiment", description=__doc__.split("\n")[0])
    parser.add_argument("name", help="report or job name, e.g. train_ngram_all_rows")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet here (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    from textsentiment.session import recommended_session

    spark = recommended_session()
    result = find_report(args.name)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
