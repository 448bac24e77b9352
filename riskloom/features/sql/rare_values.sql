SELECT model, key1, key2, freq, threshold FROM (${counts_with_threshold}) WHERE freq < threshold
