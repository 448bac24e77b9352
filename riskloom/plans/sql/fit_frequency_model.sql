${frequency_counts}
