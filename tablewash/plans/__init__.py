"""The whole cleaning chain, its fitted plan and its reports."""
