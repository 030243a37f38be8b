"""Traffic analysis: partition skew, message keys, record rates and source clustering."""
