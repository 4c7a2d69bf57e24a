"""DataFrame-to-DataFrame operators: cleaning, summaries, forecasts, words, sketches."""
