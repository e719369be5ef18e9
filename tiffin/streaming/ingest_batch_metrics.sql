SELECT batch_day, batch_no, cutoff, count(*) AS input_rows,
    count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (NOT is_late AND NOT is_written) AS repeated_rows,
    count(*) FILTER (is_written) AS written_rows,
    (sum(written_rows) OVER (ORDER BY batch_no))::BIGINT AS remembered_ids
FROM (SELECT *, sequence_number IN (SELECT sequence_number FROM ingested_records) AS is_written FROM batched_records)
GROUP BY batch_day, batch_no, cutoff
