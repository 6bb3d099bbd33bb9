"""End-to-end jobs. Each public job takes (spark, data_dir, **params) and
returns a DataFrame; jobs that persist results write below the shared folder
(see ``shelfrec.session.output_dir``) and return the written table."""
