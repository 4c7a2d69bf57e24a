"""End-to-end jobs: dataset-level queries, output-writing runs, incremental stores."""
