"""Reports on service levels, conversation flow and customers."""
