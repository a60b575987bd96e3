"""What every job needs from the cluster: size limits, shared storage and resumable output."""
