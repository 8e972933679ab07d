"""Models trained on parsed trips: tariffs, durations, tips, demand and anomalies."""
