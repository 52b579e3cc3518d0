"""End-to-end jobs: anonymization, reports, datasets, evaluation, stored experiments and taggers."""
