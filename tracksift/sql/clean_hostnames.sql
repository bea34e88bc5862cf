-- clean_hostname_lookup: reference query in DuckDB's dialect over the log chain.
SELECT src_ip, hostname FROM lookup
