import sys

from reelyard.cli import main

sys.exit(main())
