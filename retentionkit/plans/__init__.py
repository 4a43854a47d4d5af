"""End-to-end jobs composed from the operators.

``warehouse`` builds the star schema, rollups, label and feature table from the raw
feeds; the other modules hold the audit, insight, experiment, modelling and explanation
jobs that read those tables.
"""
