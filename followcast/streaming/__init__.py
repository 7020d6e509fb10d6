"""Attribution and alerts kept current while the action log arrives as a stream."""
from followcast.streaming.unanswered import UnansweredImpressions

__all__ = [ "UnansweredImpressions"]
