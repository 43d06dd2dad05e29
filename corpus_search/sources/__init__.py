"""Where text comes from: listing tables, text folders, document tables and text exports."""
