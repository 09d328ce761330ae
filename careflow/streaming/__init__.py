"""Structured Streaming versions of the admission jobs.

Monthly admission files land in a folder; each job reads them as a stream
with the declared admissions schema, joins the static facility and specialty
tables, and keeps a result table current. Every job keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off without losing
or double-counting rows.
"""
