"""carestar: a Spark warehouse for hospital encounter data.

Loads normalized patient, provider, encounter, diagnosis, procedure and
billing tables into a star schema, and reports visit volumes, common
diagnosis and procedure pairs, 30-day readmissions and revenue from either
model, with integrity checks, late-claim and provider-change handling,
streaming variants and a repeatable data generator.
"""
