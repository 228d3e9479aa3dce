"""Command-line interface for the corpus jobs: `python -m fareloom.llm JOB DATA_DIR [options]`."""

from fareloom.cli import main
from fareloom.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.page_main_texts,
    queries.deduplicated_lines,
    queries.near_duplicate_components,
    queries.source_mix,
    queries.packed_pieces,
    queries.document_shards,
    queries.exact_neighbours,
    queries.approximate_neighbours,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
