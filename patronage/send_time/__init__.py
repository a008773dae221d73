"""Email send-time optimization: customer profiles, segments, the open-probability model and its evaluation."""
