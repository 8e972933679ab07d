-- Micro-batches must end where a single batch run does.
${bronze_to_gold_first_run}
