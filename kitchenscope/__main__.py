import sys

from kitchenscope.cli import main

sys.exit(main())
