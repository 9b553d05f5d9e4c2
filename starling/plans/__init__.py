"""Query plans: the staging and mart models, the end-to-end jobs and the reports."""
