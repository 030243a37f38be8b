"""Source discovery: topic-partition descriptors, poll history and starting offsets."""
