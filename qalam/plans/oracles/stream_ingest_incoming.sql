-- stream_ingest_incoming: exact result restated in DuckDB SQL over the source tables.
SELECT * FROM incoming_abstracts
